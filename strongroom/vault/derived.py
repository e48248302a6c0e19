"""Satellites derived from a link or the staging table rather than loaded directly from events."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.operators.versions import build_versions
from strongroom.plans.feeds import Hub, Link
from strongroom.plans.rules import extract_candidate_keys
from strongroom.vault.extracts import list_keys


def build_effectivity_satellite(
    link_rows: DataFrame, link: Link, driving_hub: Hub, secondary_hub: Hub
) -> DataFrame:
    """Return the validity intervals during which each `driving_hub` key was linked to a `secondary_hub` key.

    A relationship is effective from its first link row until a row references a different secondary key. Rows with
    a null in either key or the timestamp are ignored.
    """
    observations = link_rows.select(
        driving_hub.hash_column,
        F.col(secondary_hub.hash_column).alias("hash_diff"),
        link.hash_column,
        F.col(link.time_column).alias("valid_from"),
    )
    return build_versions(
        observations.dropna(), driving_hub.hash_column, [link.hash_column]
    ).select(
        driving_hub.hash_column,
        "version_no",
        F.col("hash_diff").alias(secondary_hub.hash_column),
        link.hash_column,
        "valid_from",
        "valid_to",
        "is_active",
    )


def build_record_tracking_satellite(
    stage_rows: DataFrame, hubs: Mapping[Hub, DataFrame]
) -> DataFrame:
    """Return every key in a hub or a loadable staged row, with its occurrence count and first and last seen times.

    A hub only records when a key first arrived. This also shows keys that no longer occur and keys not yet loaded.
    """
    staged_keys = extract_candidate_keys(stage_rows, hubs).select(
        "vault_table", "row_key", "id", "load_dts"
    )
    return (
        staged_keys.unionByName(list_keys(hubs), allowMissingColumns=True)
        .groupBy(
            F.col("vault_table").alias("hub_name"), F.col("row_key").alias("hub_hk")
        )
        .agg(
            F.bool_or(F.col("id").isNull()).alias("in_hub"),
            F.count("id").alias("mentions"),
            F.min("load_dts").alias("first_seen"),
            F.max("load_dts").alias("last_seen"),
        )
    )

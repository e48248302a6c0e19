"""Checks for staged events that the vault rejects, is missing, or silently drops."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.hashing import hash_diff
from strongroom.ingest.messages import stageable
from strongroom.ingest.offsets import positions
from strongroom.operators.lookup import lookup
from strongroom.plans.events import EVENT_KEYS, event_text, with_parsed_event
from strongroom.plans.feeds import Link, Satellite, VaultTable
from strongroom.plans.layouts import POSITION_COLUMNS
from strongroom.plans.model import REGULAR_TABLES
from strongroom.plans.rules import (
    filter_events_for_table,
    is_loadable,
    required_event_keys,
    extract_candidate_keys,
    rule_violations,
)
from strongroom.sources.scratch import materialize
from strongroom.vault.extracts import list_keys


def reconcile_messages(
    messages_df: DataFrame, commits_df: DataFrame, stage_df: DataFrame, group_id: str
) -> DataFrame:
    """Match each stageable message to staged rows on all declared fields, and assign it a `status`.

    Both sides are parsed once and reduced to a digest of those fields, so no payload is shuffled.
    """
    digest = F.unhex(
        F.sha2(F.to_json(F.struct(*map(event_text, EVENT_KEYS))), 256)
    ).alias("digest")
    by_digest = with_parsed_event(stage_df).filter("event IS NOT NULL").groupBy(digest)
    stage_counts_df = materialize(
        by_digest.agg(F.count("*").alias("stage_rows"), F.min("id").alias("first_id")),
        "copies",
    )
    published_df = materialize(
        stageable(messages_df).select(
            *POSITION_COLUMNS, event_text("event_id"), digest
        ),
        "messages",
    )
    offsets_df = positions(commits_df.filter(F.col("group_id") == group_id)).select(
        "src_partition", "next_offset"
    )
    joined_df = lookup(
        lookup(published_df, stage_counts_df, "digest"),
        offsets_df,
        "src_partition",
        keys_like=published_df,
    )

    is_committed = F.col("src_offset") < F.col("next_offset")
    is_staged = F.col("first_id").isNotNull()
    status = (
        F.when(is_committed & is_staged, "staged")
        .when(is_committed, "lost")
        .when(is_staged, "will_repeat")
    )
    status_df = joined_df.select(
        *POSITION_COLUMNS,
        "event_id",
        status.otherwise("unread").alias("status"),
        "stage_rows",
        "first_id"
    )
    return status_df.fillna({"stage_rows": 0})


def find_constraint_violations(stage_df: DataFrame) -> DataFrame:
    """Return one row per staged row and payload field that violates a vault constraint."""
    rejected_df = with_parsed_event(
        stage_df, keys=required_event_keys(*REGULAR_TABLES)
    ).filter(~is_loadable())
    violations_df = rejected_df.select("id", "event_type", F.inline(rule_violations()))
    return violations_df.select("id", "field_name", "event_type", "problem")


def count_daily_rejections(stage_df: DataFrame) -> DataFrame:
    """Count violations per load date, event type and rule, with their share of that date and type's rows."""
    # Every row is also counted under a null rule, which gives the totals in the same pass.
    counts_df = (
        with_parsed_event(stage_df, keys=required_event_keys(*REGULAR_TABLES))
        .select(
            "id",
            "event_type",
            "load_dts",
            F.inline(F.array_append(rule_violations(), F.lit(None))),
        )
        .groupBy(
            F.col("load_dts").cast("date").alias("load_date"),
            "event_type",
            "field_name",
            "problem",
        )
        .agg(F.count("*").alias("bad_rows"), F.min("id").alias("first_id"))
    )
    total_rows = F.max("bad_rows").over(Window.partitionBy("load_date", "event_type"))
    return counts_df.withColumn("share", F.col("bad_rows") / total_rows).dropna(
        subset=["problem"]
    )


def find_missing_keys(
    stage_df: DataFrame, vault: Mapping[VaultTable, DataFrame]
) -> DataFrame:
    """Return keys of processed, loadable staged rows that are missing from the vault."""
    expected_keys_df = (
        extract_candidate_keys(stage_df.filter("is_processed"), vault)
        .groupBy("vault_table", "row_key")
        .agg(F.count("*").alias("stage_rows"), F.min("id").alias("first_id"))
    )
    return expected_keys_df.join(
        list_keys(vault), ["vault_table", "row_key"], "left_anti"
    )


def find_duplicate_event_ids(stage_df: DataFrame) -> DataFrame:
    """Return event IDs staged more than once, labelled `redelivery` if all duplicates match and `conflict` if not."""
    variants_df = (
        with_parsed_event(stage_df)
        .select("id", "event.*")
        .dropna(subset=["event_id"])
        .groupBy(*EVENT_KEYS)
        .agg(
            F.count("*").alias("copies"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )
    return (
        variants_df.groupBy("event_id")
        .agg(
            F.sum("copies").alias("deliveries"),
            F.count("*").alias("variants"),
            F.min("first_id").alias("first_id"),
            F.max("last_id").alias("last_id"),
        )
        .filter("deliveries > 1")
        .withColumn(
            "verdict",
            F.when(F.col("variants") == 1, "redelivery").otherwise("conflict"),
        )
    )


def count_link_deliveries(
    stage_df: DataFrame, link: Link, stored_df: DataFrame
) -> DataFrame:
    """Count staged deliveries per link key and join each key to its stored link row."""
    link_key = link.offered_key().alias("link_hk")
    deliveries_df = (
        filter_events_for_table(stage_df, link)
        .groupBy(link_key)
        .agg(F.count("*").alias("deliveries"))
    )
    return deliveries_df.join(
        stored_df.withColumnRenamed(link.hash_column, "link_hk"), "link_hk", "left"
    ).select("link_hk", "deliveries", "is_new", "user_hk", "event_dts")


def find_hash_diff_collisions(
    stage_df: DataFrame, stored_df: DataFrame, satellite: Satellite
) -> DataFrame:
    """Find distinct attribute combinations that share a hub key and `hash_diff`. A satellite keeps only one of them."""
    state_columns = [satellite.hub.hash_column, *satellite.attribute_names]
    candidates_df = filter_events_for_table(stage_df, satellite).select(
        *satellite.values()
    )
    staged_states_df = candidates_df.select(
        *state_columns, F.lit(False).alias("is_stored")
    )
    distinct_states_df = (
        staged_states_df.unionByName(
            stored_df.select(*state_columns, F.lit(True).alias("is_stored"))
        )
        .groupBy(*state_columns)
        .agg(
            F.max("is_stored").alias("in_satellite"),
            F.count_if(~F.col("is_stored")).alias("stage_rows"),
        )
        .withColumn("hash_diff", hash_diff(*map(F.col, satellite.attribute_names)))
    )
    # Colliding values are different splits of the same short string, so window partitions stay small.
    counts_df = distinct_states_df.withColumn(
        "pair_count", F.count("*").over(Window.partitionBy(*satellite.key))
    )
    return counts_df.filter("pair_count > 1").select(
        *state_columns, "hash_diff", "pair_count", "in_satellite", "stage_rows"
    )

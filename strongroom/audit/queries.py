"""Audit queries that run against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from strongroom.audit.staged import (
    find_constraint_violations,
    count_daily_rejections,
    find_hash_diff_collisions,
    find_missing_keys,
    reconcile_messages,
    find_duplicate_event_ids,
)
from strongroom.audit.stored import (
    compute_daily_growth,
    find_hash_mismatches,
    find_orphan_keys,
    build_same_as_links,
)
from strongroom.plans.layouts import CONSUMER_OFFSETS, STG_EVENTS, TOPIC_MESSAGES
from strongroom.plans.model import (
    ALL_TABLES,
    HUBS,
    LINKS,
    REGULAR_TABLES,
    SAT_USER_PROFILE,
    SATELLITES,
)
from strongroom.sources.inputs import read_for_parsing, read_table, read_vault


def stage_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vault constraints that each staged event violates."""
    return find_constraint_violations(read_for_parsing(spark, data_dir, STG_EVENTS))


def stage_rejections_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily violations of each vault constraint, to help detect a faulty producer."""
    return count_daily_rejections(read_for_parsing(spark, data_dir, STG_EVENTS))


def stage_vault_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys of events that are marked as processed but are missing from the vault."""
    return find_missing_keys(
        read_for_parsing(spark, data_dir, STG_EVENTS),
        read_vault(spark, data_dir, *REGULAR_TABLES),
    )


def repeated_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event IDs: harmless redeliveries, and reused IDs whose later values the links drop."""
    return find_duplicate_event_ids(read_for_parsing(spark, data_dir, STG_EVENTS))


def hash_diff_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct profiles of the same user that share a hash diff."""
    stage_df = read_for_parsing(spark, data_dir, STG_EVENTS)
    return find_hash_diff_collisions(
        stage_df, read_table(spark, data_dir, SAT_USER_PROFILE), SAT_USER_PROFILE
    )


def vault_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hub keys in links and satellites that have no matching hub row."""
    return find_orphan_keys(read_vault(spark, data_dir, *ALL_TABLES))


def hub_same_as_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map hub rows with the same normalized business key to a master record."""
    return build_same_as_links(read_vault(spark, data_dir, *HUBS))


def vault_hash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored hash keys and hash diffs that can't be reproduced from the stored values."""
    return find_hash_mismatches(read_vault(spark, data_dir, *HUBS, *SATELLITES))


def vault_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows loaded into each hub and link per day and record source."""
    return compute_daily_growth(read_vault(spark, data_dir, *HUBS, *LINKS))

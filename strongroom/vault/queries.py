"""Vault loads and history builds, each run on a working copy of the tables in a data directory.

Queries that build new tables write them to the `target` directory, or to scratch space if none is given.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.times import timestamp_literal
from strongroom.operators.stacking import union_with_label
from strongroom.operators.versions import close_versions
from strongroom.plans.feeds import Hub, Satellite, Stamp, VaultTable
from strongroom.plans.layouts import POSITION_COLUMNS, STG_EVENTS
from strongroom.plans.model import (
    ALL_TABLES,
    HUB_CONTENT,
    HUB_PLATFORM,
    HUB_USER,
    HUBS,
    LINK_ACTION,
    LINK_LOGIN,
    REGULAR_TABLES,
    SAT_PLATFORM,
    SAT_USER_PROFILE,
    SATELLITES,
)
from strongroom.plans.rules import filter_events_for_table
from strongroom.session import run_concurrently
from strongroom.sources.inputs import (
    read_for_parsing,
    read_table,
    read_vault,
    copy_to_temp_warehouse,
)
from strongroom.sources.scratch import materialize, create_scratch_path
from strongroom.sources.stage import pending
from strongroom.sources.warehouse import Warehouse
from strongroom.vault.derived import (
    build_effectivity_satellite,
    build_record_tracking_satellite,
)
from strongroom.vault.drills import simulate_interrupted_load, strict_load_and_repair
from strongroom.vault.load import load_pending, load_rows

# A fixed audit stamp keeps query results deterministic. Scheduled runs use the current time.
FIXED_AUDIT_STAMP = Stamp(datetime(2024, 5, 1))
RUN_START = datetime(2024, 3, 20)
SAMPLE_USER_HASH_PREFIXES = ("0", "1", "2", "3")


def vault_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the missing tables in a warehouse that has only hubs, and describe every stored table.

    Initialisation runs on every start-up, so it is called twice here to simulate a restart.
    """
    warehouse = copy_to_temp_warehouse(spark, data_dir, *HUBS)
    warehouse.initialise()
    warehouse.initialise()
    return warehouse.describe()


def vault_load_retry(
    spark: SparkSession, data_dir: str, stamp: Stamp = FIXED_AUDIT_STAMP
) -> DataFrame:
    """Abort a load after the hubs and the login link, rerun it, and return row counts for each table."""
    warehouse = copy_to_temp_warehouse(spark, data_dir, STG_EVENTS, *REGULAR_TABLES)
    return simulate_interrupted_load(warehouse, stamp, stop_after=(*HUBS, LINK_LOGIN))


def vault_load_strict(
    spark: SparkSession, data_dir: str, stamp: Stamp = FIXED_AUDIT_STAMP
) -> DataFrame:
    """Load with `on_error="fail"` before and after quarantining invalid rows, and report both attempts."""
    return strict_load_and_repair(
        copy_to_temp_warehouse(spark, data_dir, STG_EVENTS, *REGULAR_TABLES), stamp
    )


def load_hub_user(
    spark: SparkSession, data_dir: str, stamp: Stamp = FIXED_AUDIT_STAMP
) -> DataFrame:
    """Insert new users from pending events, and return the hub with inserted rows flagged `is_new`."""
    return _load_single_table(spark, data_dir, HUB_USER, stamp)


def load_hub_content(
    spark: SparkSession, data_dir: str, stamp: Stamp = FIXED_AUDIT_STAMP
) -> DataFrame:
    """Insert new content items from pending events, and return the hub with inserted rows flagged `is_new`."""
    return _load_single_table(spark, data_dir, HUB_CONTENT, stamp)


def load_hub_platform(
    spark: SparkSession, data_dir: str, stamp: Stamp = FIXED_AUDIT_STAMP
) -> DataFrame:
    """Insert new platforms from pending events, and return the hub with inserted rows flagged `is_new`."""
    return _load_single_table(spark, data_dir, HUB_PLATFORM, stamp)


def load_link_login(
    spark: SparkSession, data_dir: str, stamp: Stamp = FIXED_AUDIT_STAMP
) -> DataFrame:
    """Insert new logins from pending events, and return the link with inserted rows flagged `is_new`."""
    return _load_single_table(spark, data_dir, LINK_LOGIN, stamp)


def load_link_action(
    spark: SparkSession, data_dir: str, stamp: Stamp = FIXED_AUDIT_STAMP
) -> DataFrame:
    """Insert new actions from pending events, and return the link with inserted rows flagged `is_new`."""
    return _load_single_table(spark, data_dir, LINK_ACTION, stamp)


def mark_processed(
    spark: SparkSession, data_dir: str, run_start: datetime = RUN_START
) -> DataFrame:
    """Replay a run starting at `run_start` while rows keep arriving, and return staged rows with processed flags."""
    stage_rows = read_table(spark, data_dir, STG_EVENTS)
    arrives_after_start = (
        F.col("load_dts") >= timestamp_literal(run_start)
    ).eqNullSafe(True)
    stage = Warehouse.temporary(spark).stage
    stage.append(stage_rows.filter(~arrives_after_start))
    claim = stage.claim()
    stage.append(stage_rows.filter(arrives_after_start))
    stage.mark_processed(claim)
    return stage.read_with_marks_of(claim).drop("payload", *POSITION_COLUMNS)


def hub_key_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hubs' record-tracking satellite, showing when each business key was first and last staged."""
    return build_record_tracking_satellite(
        read_for_parsing(spark, data_dir, STG_EVENTS),
        read_vault(spark, data_dir, *HUBS),
    )


def _load_single_table(
    spark: SparkSession, data_dir: str, table: VaultTable, stamp: Stamp
) -> DataFrame:
    warehouse = copy_to_temp_warehouse(spark, data_dir, table)
    pending_rows = pending(read_for_parsing(spark, data_dir, STG_EVENTS))
    load_rows(
        warehouse,
        pending_rows if isinstance(table, Hub) else pending_rows.filter(table.takes()),
        stamp,
        [table],
    )
    return warehouse.read_since_import(table)


def _generic_hub_columns(hub: Hub) -> list[Column | str]:
    business_key = F.col(hub.business_key.name).cast("string").alias("business_key")
    return [F.col(hub.hash_column).alias("hub_hk"), business_key, "load_dts", "rec_src"]

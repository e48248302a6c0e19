"""Recovery drills that simulate a failure on a copy of a warehouse and report row counts at each step."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.operators.stacking import union_with_label
from strongroom.plans.feeds import Stamp, VaultTable
from strongroom.plans.model import REGULAR_TABLES
from strongroom.sources.warehouse import Warehouse
from strongroom.vault.load import (
    UnloadableRowsError,
    load_pending,
    open_batch,
    quarantine_unloadable_rows,
)


def simulate_interrupted_load(
    warehouse: Warehouse, stamp: Stamp, stop_after: Sequence[VaultTable]
) -> DataFrame:
    """Abort a load after it writes the `stop_after` tables, then rerun it. Return one row per vault table.

    A DataFrame is a snapshot of its table's parts at creation time, so the earlier counts can be evaluated lazily.
    """
    vault_before = warehouse.read_vault(REGULAR_TABLES)
    with open_batch(warehouse, warehouse.stage.pending(), stamp) as interrupted_batch:
        interrupted_batch.quarantine()
        interrupted_batch.insert(stop_after)
    pending_at_stop = warehouse.stage.pending()

    load_pending(warehouse, stamp)

    def get_table_counts(table: VaultTable) -> DataFrame:
        df = warehouse.table(table).read()
        counts_after = df.agg(
            F.count("*").alias("rows_after"),
            F.count_distinct(*table.key).alias("distinct_keys"),
        )
        return counts_after.select(
            _scalar_count(vault_before[table]).alias("rows_before"), "*"
        )

    counts = {table.name: get_table_counts(table) for table in REGULAR_TABLES}
    return union_with_label("vault_table", counts).withColumns(
        {
            "pending_at_stop": _scalar_count(pending_at_stop),
            "quarantined": _scalar_count(warehouse.quarantine.read()),
            "pending_after": _scalar_count(warehouse.stage.pending()),
        }
    )


def strict_load_and_repair(warehouse: Warehouse, stamp: Stamp) -> DataFrame:
    """Load with `on_error="fail"`, quarantine the invalid rows and retry. Return one row per attempt and table."""
    first_attempt = _run_strict_attempt(warehouse, stamp, 1)
    quarantine_unloadable_rows(warehouse, stamp)
    return first_attempt.unionByName(_run_strict_attempt(warehouse, stamp, 2))


def _run_strict_attempt(warehouse: Warehouse, stamp: Stamp, attempt: int) -> DataFrame:
    try:
        status, report = "ok", load_pending(warehouse, stamp, on_error="fail")
    except UnloadableRowsError as error:
        status, report = "failed", error.report
    vault = warehouse.read_vault(REGULAR_TABLES)
    counts = {
        table.name: df.agg(F.count("*").alias("row_count"))
        for table, df in vault.items()
    }
    return union_with_label("vault_table", counts).select(
        F.lit(attempt).alias("attempt"),
        "vault_table",
        F.lit(status).alias("status"),
        F.lit(report.bad_rows).cast("bigint").alias("bad_rows"),
        F.lit(report.first_bad_id).cast("bigint").alias("first_bad_id"),
        "row_count",
        _scalar_count(warehouse.stage.pending()).alias("pending_after"),
    )


def _scalar_count(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()

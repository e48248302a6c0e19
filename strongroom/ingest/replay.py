"""Dead-letter replay: stage a corrected copy of a rejected message exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.ingest.messages import validate_messages
from strongroom.ingest.staging import stage_messages
from strongroom.operators.lookup import lookup
from strongroom.plans.events import event_text, with_parsed_event
from strongroom.plans.layouts import MESSAGE_REPAIRS, POSITION_COLUMNS, Field, Layout
from strongroom.sources.tables import Table
from strongroom.sources.warehouse import Warehouse

# The repair that each replay selected for a dead letter. `reason` is null if the repair is valid.
_VERDICTS = Layout("repair_verdicts", (*MESSAGE_REPAIRS.fields, Field("reason")))
_SETTLED = "SETTLED"
_POSITION_KEY = list(POSITION_COLUMNS)


def replay_repairs(warehouse: Warehouse, repairs: DataFrame) -> None:
    """Stage the first valid repair for each unresolved dead letter. Other repairs are ignored.

    Selected repairs are persisted first, staged under their own label and only then flagged as settled. The next run
    therefore completes an interrupted replay regardless of its own input, and no dead letter is staged twice.
    """
    verdicts = warehouse.table(_VERDICTS)
    with warehouse.lease("replay"):
        existing_verdicts = verdicts.read()
        unresolved = warehouse.dead_letters.read().join(
            existing_verdicts.filter("reason IS NULL"), _POSITION_KEY, "left_anti"
        )
        selected_repairs = _select_best_repairs(
            validate_messages(repairs.join(unresolved, _POSITION_KEY, "left_semi"))
        )
        verdicts.append(
            selected_repairs.join(existing_verdicts, "repair_id", "left_anti")
        )
        for part in verdicts.unflagged(_SETTLED):
            valid_repairs = (
                verdicts.read([part]).filter("reason IS NULL").drop("reason")
            )
            if not valid_repairs.isEmpty():
                stage_messages(
                    warehouse,
                    valid_repairs,
                    f"repairs-{part.attempt}",
                    order=["repair_id"],
                )
            verdicts.flag([part], _SETTLED)


def build_replay_report(warehouse: Warehouse) -> DataFrame:
    """Report each dead letter as `staged` with its stage row, `refused` with its last repair's reason, or `unrepaired`."""
    dead_letters = (
        warehouse.dead_letters.read()
        .dropna(subset=_POSITION_KEY)
        .select(*_POSITION_KEY, F.col("reason").alias("own"))
        .distinct()
    )
    outcomes = dead_letters.join(
        _select_best_repairs(_read_settled_verdicts(warehouse.table(_VERDICTS))),
        _POSITION_KEY,
        "left",
    )
    stage = warehouse.stage
    # Few positions have repairs, so filter the stage with a semi join before parsing any payloads.
    repaired = lookup(
        stage.read(),
        outcomes.filter("repair_id IS NOT NULL").select(_POSITION_KEY),
        _POSITION_KEY,
        "left_semi",
    )
    status = F.when(F.col("repair_id").isNull(), "unrepaired").when(
        F.col("reason").isNull(), "staged"
    )
    return outcomes.join(
        with_parsed_event(repaired, keys=("event_id",)), _POSITION_KEY, "left"
    ).select(
        *_POSITION_KEY,
        status.otherwise("refused").alias("status"),
        "repair_id",
        F.when(F.col("repair_id").isNull(), F.col("own"))
        .otherwise(F.col("reason"))
        .alias("reason"),
        *(
            "id",
            "payload",
            event_text("event_id"),
            "event_type",
            "event_dts",
            "is_processed",
        ),
    )


def _read_settled_verdicts(verdicts: Table) -> DataFrame:
    return verdicts.read(verdicts.flagged(_SETTLED))


def _select_best_repairs(validated_repairs: DataFrame) -> DataFrame:
    """Select the first valid repair for each partition and offset, or the last repair if none is valid."""
    repair = F.struct("repair_id", "reason", "message")
    best_repair = F.coalesce(
        F.min(F.when(F.col("reason").isNull(), repair)), F.max(repair)
    ).alias("best")
    return (
        validated_repairs.groupBy(_POSITION_KEY)
        .agg(best_repair)
        .select(*_POSITION_KEY, "best.*")
    )

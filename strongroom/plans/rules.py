"""Validation of parsed events against the vault's constraints, applied before deduplication and writes."""

from collections.abc import Iterable, Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.plans.events import with_parsed_event
from strongroom.plans.feeds import ValidationRule, VaultTable
from strongroom.plans.model import REGULAR_TABLES


def required_event_keys(*tables: VaultTable) -> tuple[str, ...]:
    """Return the event keys that must be parsed to validate and load `tables`."""
    return tuple(dict.fromkeys(key for table in tables for key in table.event_keys))


@cache
def _scoped_rules(table: VaultTable) -> list[ValidationRule]:
    is_source_event = table.takes()
    return [
        rule._replace(broken=is_source_event & rule.broken) for rule in table.rules()
    ]


@cache
def meets_rules(*tables: VaultTable) -> Column:
    """Return a predicate that is true when an event violates no rule of `tables`."""
    return ~reduce(
        or_, (rule.broken for table in tables for rule in _scoped_rules(table))
    ).eqNullSafe(True)


@cache
def rejection(*tables: VaultTable) -> Column:
    """Every broken rule in words, such as `user_id: not_integer; city: too_long`; empty if there is none."""
    rules = (rule for table in tables for rule in _scoped_rules(table))
    return F.concat_ws(
        "; ",
        *(F.when(rule.broken, f"{rule.field_name}: {rule.problem}") for rule in rules),
    )


def rule_violations(tables: Sequence[VaultTable] = REGULAR_TABLES) -> Column:
    """Return all violations as an array of (field_name, problem) structs."""
    violations = [
        F.when(
            rule.broken,
            F.struct(
                F.lit(rule.field_name).alias("field_name"),
                F.lit(rule.problem).alias("problem"),
            ),
        )
        for table in tables
        for rule in _scoped_rules(table)
    ]
    return F.array_compact(F.array(*violations))


def is_loadable() -> Column:
    """Return a predicate for events that the regular load accepts. Rejected events aren't loaded into any table."""
    return meets_rules(*REGULAR_TABLES)


def loadable_events(stage_df: DataFrame) -> DataFrame:
    """Parse staging rows and keep those that pass validation for the regular load."""
    return with_parsed_event(
        stage_df, keys=required_event_keys(*REGULAR_TABLES)
    ).filter(is_loadable())


def extract_candidate_keys(
    stage_df: DataFrame, tables: Iterable[VaultTable]
) -> DataFrame:
    """Explode each loadable staging row into one row per target table, adding `vault_table` and `row_key`."""
    keys = [
        F.when(
            table.takes(),
            F.struct(
                F.lit(table.name).alias("vault_table"),
                table.offered_key().alias("row_key"),
            ),
        )
        for table in tables
    ]
    return (
        loadable_events(stage_df)
        .select(*stage_df.columns, F.inline(F.array(*keys)))
        .dropna(subset=["vault_table"])
    )


def filter_events_for_table(stage_df: DataFrame, table: VaultTable) -> DataFrame:
    """Parse staging rows and keep the loadable source events of `table` that also pass its own rules."""
    tables = tuple(dict.fromkeys((*REGULAR_TABLES, table)))
    return with_parsed_event(stage_df, keys=required_event_keys(*tables)).filter(
        table.takes() & meets_rules(*tables)
    )

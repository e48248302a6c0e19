"""Maintenance jobs that rewrite stored parts: small-file compaction and user erasure.

A rewrite is visible to readers only once it is complete. Replaced parts stay on disk until their owner deletes them.
"""

from collections.abc import Sequence
from itertools import compress, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.hashing import hash_key
from strongroom.operators.lookup import lookup
from strongroom.operators.stacking import union_all
from strongroom.plans.events import with_parsed_event
from strongroom.plans.feeds import VaultTable
from strongroom.plans.layouts import QUARANTINE, STG_EVENTS, Layout, hash_field
from strongroom.plans.model import HUB_USER, LINKS, SAT_USER_PROFILE
from strongroom.session import run_concurrently
from strongroom.sources.scratch import materialize, scratch_scope
from strongroom.sources.tables import TARGET_FILE_BYTES, Table
from strongroom.sources.warehouse import Warehouse

TABLES_WITH_USERS = (STG_EVENTS, QUARANTINE, *LINKS, SAT_USER_PROFILE, HUB_USER)

_USER_HASH_COLUMN = HUB_USER.hash_column
_ERASED_KEYS = Layout(
    "erased_keys", (hash_field(_USER_HASH_COLUMN),), (_USER_HASH_COLUMN,)
)
_ERASED = "ERASED"


def compact_tables(
    warehouse: Warehouse,
    tables: Sequence[Layout | VaultTable],
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> list[Layout | VaultTable]:
    """Compact small files to about `target_file_bytes` each without changing any rows. Return the compacted tables."""
    with warehouse.load_lease(), warehouse.staging_lease():
        was_compacted = run_concurrently(
            warehouse.spark,
            lambda table: warehouse.table(table).compact(target_file_bytes),
            tables,
        )
    return list(compress(tables, was_compacted))


def erase_users(warehouse: Warehouse, requests: DataFrame) -> int:
    """Delete each `user_id` in `requests` from `TABLES_WITH_USERS` and return the number of deleted rows.

    A user has one hash key per string representation of their id in the hub or staged events. Those rows are the only
    record of the keys, so all keys are persisted before any deletion. The next run completes an interrupted erasure.
    """
    erasure_log = warehouse.table(_ERASED_KEYS)
    with warehouse.load_lease(), warehouse.staging_lease(), scratch_scope():
        erasure_log.append(
            _find_user_hash_keys(
                warehouse,
                materialize(requests.select("user_id").dropna().distinct(), "requests"),
            )
        )
        pending_parts = erasure_log.unflagged(_ERASED)
        keys = erasure_log.read(pending_parts)
        deleted_counts = run_concurrently(
            warehouse.spark,
            lambda table: _erase_keys(warehouse.table(table), keys),
            TABLES_WITH_USERS,
        )
        erasure_log.flag(pending_parts, _ERASED)
    return sum(deleted_counts)


def _find_user_hash_keys(warehouse: Warehouse, user_ids: DataFrame) -> DataFrame:
    payloads = union_all(
        table.read().select("payload")
        for table in (warehouse.stage, warehouse.quarantine)
    )
    staged_keys = with_parsed_event(payloads, keys=HUB_USER.event_keys).select(
        HUB_USER.values()
    )
    known_keys = staged_keys.union(
        warehouse.table(HUB_USER).read().select(_USER_HASH_COLUMN, "user_id")
    ).distinct()
    canonical_keys = user_ids.select(
        hash_key(F.col("user_id").cast("string")).alias(_USER_HASH_COLUMN)
    )
    return canonical_keys.union(
        known_keys.join(user_ids, "user_id", "left_semi").select(_USER_HASH_COLUMN)
    ).distinct()


def _erase_keys(table: Table, keys: DataFrame) -> int:
    """Delete rows matching `keys`, rewriting only the affected parts. Return the number of deleted rows."""

    def join_on_user_key(df: DataFrame, how: str) -> DataFrame:
        if _USER_HASH_COLUMN not in df.columns:
            df = (
                with_parsed_event(df, keys=HUB_USER.event_keys)
                .withColumn(_USER_HASH_COLUMN, HUB_USER.hash())
                .drop("event")
            )
        return lookup(df, keys, _USER_HASH_COLUMN, how)

    match_counts = dict(
        join_on_user_key(table.read_with_part(), "left_semi")
        .groupBy("part")
        .count()
        .collect()
    )
    for has_matches, consecutive_parts in groupby(
        table.parts(), lambda part: part.name in match_counts
    ):
        if has_matches:
            parts = list(consecutive_parts)
            table.rewrite(parts, join_on_user_key(table.read(parts), "left_anti"))
    return sum(match_counts.values())

"""Internal consistency checks for the stored vault tables."""

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.hashing import hash_diff, hash_key
from strongroom.operators.lookup import lookup
from strongroom.operators.stacking import union_with_label, union_all
from strongroom.plans.feeds import Hub, Link, Satellite, VaultTable
from strongroom.sources.tables import part_number
from strongroom.sources.warehouse import Warehouse


def find_orphan_keys(vault: Mapping[VaultTable, DataFrame]) -> DataFrame:
    """Return hub keys referenced by a link or satellite but missing from the hub. Null keys are ignored."""

    def find_child_orphans(child: Link | Satellite, hub: Hub) -> DataFrame:
        referenced_keys_df = (
            vault[child]
            .dropna(subset=hub.key)
            .groupBy(hub.key)
            .agg(
                F.count("*").alias("orphan_rows"),
                F.min(child.time_column).alias("first_seen"),
            )
        )
        return referenced_keys_df.join(vault[hub], hub.key, "left_anti").select(
            F.lit(child.name).alias("child_table"),
            F.lit(hub.hash_column).alias("key_column"),
            F.col(hub.hash_column).alias("missing_hk"),
            "orphan_rows",
            "first_seen",
        )

    return union_all(
        find_child_orphans(child, hub)
        for child in vault
        if not isinstance(child, Hub)
        for hub in child.hubs
    )


def build_same_as_links(hubs: Mapping[Hub, DataFrame]) -> DataFrame:
    """Map duplicate hub rows to their master: the earliest loaded row with the same normalized business key."""
    normalized_hubs = {
        hub.name: df.select(
            F.col(hub.hash_column).alias("duplicate_hk"),
            _normalize_business_key(hub).alias("business_key"),
            "load_dts",
        )
        for hub, df in hubs.items()
    }
    df = union_with_label("hub_name", normalized_hubs).dropna(subset=["business_key"])
    load_order = F.struct(F.col("load_dts").isNull(), "load_dts", "duplicate_hk")
    duplicate_groups_df = (
        df.groupBy("hub_name", "business_key")
        .agg(
            F.min_by("duplicate_hk", load_order).alias("master_hk"),
            F.count("*").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    return (
        lookup(df, duplicate_groups_df, ["hub_name", "business_key"], "inner")
        .filter("duplicate_hk != master_hk")
        .select("hub_name", "duplicate_hk", "master_hk", "business_key", "group_size")
    )


def find_hash_mismatches(tables: Mapping[Hub | Satellite, DataFrame]) -> DataFrame:
    """Return rows whose stored hash key or hash diff differs from the hash recomputed from their values."""

    def build_hash_columns(table: Hub | Satellite) -> list[Column]:
        if isinstance(table, Hub):
            expected = hash_key(F.col(table.business_key.name).cast("string"))
        else:
            expected = hash_diff(*map(F.col, table.attribute_names))
        stored = F.col(table.key[-1])
        return [
            F.col(table.key[0]).alias("hub_hk"),
            stored.alias("stored_hash"),
            expected.alias("expected_hash"),
        ]

    hashes_df = union_with_label(
        "vault_table",
        {
            table.name: df.select(build_hash_columns(table))
            for table, df in tables.items()
        },
    )
    return hashes_df.filter("stored_hash IS DISTINCT FROM expected_hash")


def compute_daily_growth(tables: Mapping[Hub | Link, DataFrame]) -> DataFrame:
    """Count added rows and load runs per table, record source and day, with a running total of rows."""
    loads_df = union_with_label(
        "vault_table",
        {table.name: df.select("rec_src", "load_dts") for table, df in tables.items()},
    )
    daily_df = loads_df.groupBy(
        "vault_table", "rec_src", F.col("load_dts").cast("date").alias("load_date")
    ).agg(F.count("*").alias("rows_added"), F.count_distinct("load_dts").alias("runs"))
    date_window = Window.partitionBy("vault_table", "rec_src").orderBy("load_date")
    return daily_df.withColumn("rows_so_far", F.sum("rows_added").over(date_window))


def build_run_log(warehouse: Warehouse, tables: Sequence[VaultTable]) -> DataFrame:
    """Count the rows added to each table per write, with a running total. An import counts as write 1."""
    parts_df = union_with_label(
        "vault_table",
        {t.name: warehouse.table(t).read_with_part().select("part") for t in tables},
    )
    writes_df = parts_df.groupBy("vault_table", part_number().alias("write_no")).agg(
        F.count("*").alias("rows_added")
    )
    write_window = Window.partitionBy("vault_table").orderBy("write_no")
    return writes_df.withColumn("rows_so_far", F.sum("rows_added").over(write_window))


def _normalize_business_key(hub: Hub) -> Column:
    return F.translate(
        F.trim(F.col(hub.business_key.name).cast("string")),
        ascii_uppercase,
        ascii_lowercase,
    )

"""The warehouse: a root folder containing the staging table, the vault tables and rejected records."""

import json
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.operators.stacking import union_all
from strongroom.plans.feeds import VaultTable
from strongroom.plans.layouts import (
    CONSUMER_OFFSETS,
    DEAD_LETTERS,
    QUARANTINE,
    STG_EVENTS,
    Layout,
)
from strongroom.plans.model import ALL_TABLES
from strongroom.session import run_concurrently
from strongroom.sources.lease import LEASE_DURATION, Lease
from strongroom.sources.scratch import create_scratch_folder
from strongroom.sources.stage import Stage
from strongroom.sources.tables import Table

_CONSTRAINTS_FILE = "_constraints.json"
_IMPORT = "import"
_STAGING_RETENTION = timedelta(days=1)
_DECLARED_TABLE_SPECS = (STG_EVENTS, *(table.layout for table in ALL_TABLES))


def get_table_spec(table: Layout | VaultTable) -> Layout:
    return table if isinstance(table, Layout) else table.layout


class Warehouse:
    """A collection of tables, each stored in a sub-folder named after it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @staticmethod
    def temporary(spark: SparkSession) -> "TemporaryWarehouse":
        """Create an empty warehouse in the shared scratch space, kept until this application ends."""
        return TemporaryWarehouse(spark)

    @property
    def stage(self) -> Stage:
        return Stage(self.spark, self.path_of(STG_EVENTS.name))

    @property
    def dead_letters(self) -> Table:
        """Messages and lines that couldn't be staged."""
        return self.table(DEAD_LETTERS)

    @property
    def quarantine(self) -> Table:
        """Staged rows that couldn't be loaded."""
        return self.table(QUARANTINE)

    @property
    def commits(self) -> Table:
        """Offsets committed by consumer groups."""
        return self.table(CONSUMER_OFFSETS)

    def lease(
        self,
        name: str,
        duration: timedelta = LEASE_DURATION,
        patience: timedelta = timedelta(),
    ) -> Lease:
        return Lease(self.spark, self.path_of(f"_leases/{name}"), duration, patience)

    def load_lease(
        self, duration: timedelta = LEASE_DURATION, patience: timedelta = timedelta()
    ) -> Lease:
        """Return the lease required to modify the vault. By default, a concurrent job fails without waiting."""
        return self.lease("load", duration, patience)

    def staging_lease(self) -> Lease:
        """Return the lease required to assign stage ids. A concurrent job waits for it to be released."""
        return self.lease("staging", patience=_STAGING_RETENTION)

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def table(self, table: Layout | VaultTable) -> Table:
        if table.name == STG_EVENTS.name:
            return self.stage
        return Table(self.spark, self.path_of(table.name), get_table_spec(table))

    def import_tables(
        self, dfs_by_table: Mapping[Layout | VaultTable, DataFrame]
    ) -> None:
        """Seed tables with existing data, unchanged. Tables that already have rows are skipped."""

        def import_table(table: Layout | VaultTable) -> None:
            target = self.table(table)
            if not target.parts() or target.read().isEmpty():
                target.append(dfs_by_table[table], _IMPORT)

        run_concurrently(self.spark, import_table, dfs_by_table)

    def read_vault(
        self, tables: Sequence[VaultTable] = ALL_TABLES
    ) -> dict[VaultTable, DataFrame]:
        return {table: self.table(table).read() for table in tables}

    def read_since_import(self, table: Layout | VaultTable) -> DataFrame:
        """Read a table with an `is_new` column that is true for loaded rows and false for imported rows."""
        df = self.table(table).read_with_part()
        return df.withColumn("is_new", ~F.col("part").endswith(_IMPORT)).drop("part")

    def initialise(self, specs: Sequence[Layout] = _DECLARED_TABLE_SPECS) -> None:
        """Create missing tables as empty tables, and store each table's key and length constraints in its folder."""

        def create_table(spec: Layout) -> None:
            table = self.table(spec)
            if not table.parts():
                table.append(table.read(), "create")
            max_lengths = {field.name: field.max_length for field in spec.fields}
            table.folder.write_once(
                _CONSTRAINTS_FILE,
                json.dumps({"key": spec.key, "max_length": max_lengths}),
            )

        run_concurrently(self.spark, create_table, specs)

    def describe(self, specs: Sequence[Layout] = _DECLARED_TABLE_SPECS) -> DataFrame:
        """Return one row per declared column of each initialised table, using stored metadata rather than the specs."""
        return union_all(run_concurrently(self.spark, self._describe, specs))

    def _describe(self, spec: Layout) -> DataFrame:
        table = self.table(spec)
        constraints = json.loads(table.folder.read_text(_CONSTRAINTS_FILE))
        declared_fields = [
            field
            for field in table.stored_schema()
            if field.name in constraints["max_length"]
        ]
        columns = [
            F.struct(
                F.lit(spec.name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(ordinal).alias("column_no"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.lit(field.name in constraints["key"]).alias("in_key"),
                F.lit(constraints["max_length"][field.name])
                .cast("int")
                .alias("max_length"),
            )
            for ordinal, field in enumerate(declared_fields, start=1)
        ]
        return (
            table.read()
            .agg(F.count("*").alias("row_count"))
            .select(F.inline(F.array(*columns)), "row_count")
        )


class TemporaryWarehouse(Warehouse):
    """A warehouse that creates its own scratch folder. Unlike other warehouses, it may delete files."""

    def __init__(self, spark: SparkSession):
        self._space = create_scratch_folder(spark, "warehouse")
        super().__init__(spark, self._space.path)

    def remove_replaced(self, tables: Sequence[Layout | VaultTable]) -> None:
        for table in tables:
            for part in self.table(table).replaced_parts():
                self._space.remove_inside(f"{table.name}/{part.folder}")

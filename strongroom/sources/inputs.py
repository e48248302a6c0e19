"""Read tables by name from a data directory, using their declared schemas.

A data directory holds either `<table>.parquet` exports or a live warehouse. It is treated as read-only: queries
that modify tables run against copies in a temporary warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from strongroom.plans.feeds import VaultTable
from strongroom.plans.layouts import STG_EVENTS, Layout
from strongroom.sources.files import Folder
from strongroom.sources.warehouse import TemporaryWarehouse, Warehouse, get_table_spec

_MIN_REPARTITION_BYTES = 1 << 20


def read_table(
    spark: SparkSession, data_dir: str, table: Layout | VaultTable
) -> DataFrame:
    if Folder(spark, data_dir).exists(table.name):
        return (
            Warehouse(spark, data_dir)
            .table(table)
            .read()
            .select(get_table_spec(table).columns)
        )
    return spark.read.schema(get_table_spec(table).schema).parquet(
        f"{data_dir}/{table.name}.parquet"
    )


def read_tables(
    spark: SparkSession, data_dir: str, *tables: Layout | VaultTable
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_vault(
    spark: SparkSession, data_dir: str, *tables: VaultTable
) -> dict[VaultTable, DataFrame]:
    return {table: read_table(spark, data_dir, table) for table in tables}


def read_for_parsing(spark: SparkSession, data_dir: str, spec: Layout) -> DataFrame:
    """Read a table of JSON payloads, repartitioning it if it is a single file that would leave most cores idle.

    Parsing costs several times as much as the shuffle. Tables that Spark can already split aren't repartitioned.
    """
    df = read_table(spark, data_dir, spec)
    folder = Folder(spark, data_dir)
    file_name = f"{spec.name}.parquet"
    cores = spark.sparkContext.defaultParallelism
    if (folder.row_groups(file_name) or cores) < cores / 2 and folder.size(
        file_name
    ) > _MIN_REPARTITION_BYTES:
        return df.repartition(cores, *spec.key)
    return df


def copy_to_temp_warehouse(
    spark: SparkSession, data_dir: str, *tables: Layout | VaultTable
) -> TemporaryWarehouse:
    """Copy `tables` into a new temporary warehouse and return it."""
    warehouse = Warehouse.temporary(spark)
    readers = {
        table: read_for_parsing if table == STG_EVENTS else read_table
        for table in tables
    }
    warehouse.import_tables(
        {table: read(spark, data_dir, table) for table, read in readers.items()}
    )
    return warehouse

"""Readers for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from strongroom.sources.files import Folder

_MIN_REPARTITION_BYTES = 4 << 20


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents`, repartitioning across all cores if it is a single file that would leave most of them idle."""
    docs = read_corpus(spark, data_dir, "documents")
    folder = Folder(spark, data_dir)
    num_cores = spark.sparkContext.defaultParallelism
    has_few_row_groups = (
        folder.row_groups("documents.parquet") or num_cores
    ) < num_cores / 2
    if has_few_row_groups and folder.size("documents.parquet") > _MIN_REPARTITION_BYTES:
        return docs.repartition(num_cores, "doc_id")
    return docs

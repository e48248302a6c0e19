"""Stage retention: move old processed rows to an archive partitioned by load date."""

import hashlib
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.times import timestamp_literal
from strongroom.operators.stacking import union_all
from strongroom.sources.files import Folder
from strongroom.sources.stage import Stage
from strongroom.sources.tables import Part

_ARCHIVED_TO_PREFIX = "_archived_to_"


def read_archive(stage: Stage, archive_path: str) -> DataFrame:
    """Read a stage's archived rows, including the `load_date` partition column."""
    if not Folder(stage.spark, archive_path).exists():
        return _with_load_date(stage.read([]))
    return stage.spark.read.schema(
        stage.layout.schema.add("load_date", "date")
    ).parquet(archive_path)


def read_with_archives(stage: Stage, archive_paths: Sequence[str] = ()) -> DataFrame:
    """Read all staged and archived rows. Pass `archive_paths` to override the recorded locations if archives have moved.

    Raises `FileNotFoundError` if an archive is missing, since a vault rebuilt without it would silently lose rows.
    """
    paths = archive_paths or [
        stage.folder.read_text(name)
        for name in stage.folder.find(f"{_ARCHIVED_TO_PREFIX}*")
    ]
    for path in paths:
        if not Folder(stage.spark, path).exists():
            raise FileNotFoundError(f"The stage's archive {path} is missing")
    return union_all(
        [stage.read(), *(read_archive(stage, path).drop("load_date") for path in paths)]
    )


def archive_stage(stage: Stage, archive_path: str, cutoff: datetime) -> int:
    """Move processed rows staged before `cutoff` to the archive and return the number of rows moved.

    Rows are removed from the stage only after they are archived, and retrying an interrupted run creates no
    duplicates. Only the range of stage parts containing eligible rows is rewritten.
    """
    is_archivable = (
        F.col("is_processed") & (F.col("load_dts") < timestamp_literal(cutoff))
    ).eqNullSafe(True)
    row_count, first_part, last_part, first_date, last_date = (
        _with_load_date(stage.read_with_part().filter(is_archivable))
        .agg(
            F.count("*"),
            F.min("part"),
            F.max("part"),
            F.min("load_date"),
            F.max("load_date"),
        )
        .first()
    )
    if not row_count:
        return 0
    parts = stage.parts_between(Part.parse(first_part), Part.parse(last_part))
    staged = stage.read(parts)
    archived = read_archive(stage, archive_path).filter(
        F.col("load_date").between(str(first_date), str(last_date))
    )
    to_archive = _with_load_date(staged.filter(is_archivable)).join(
        archived.select("id"), "id", "left_anti"
    )
    to_archive.write.mode("append").partitionBy("load_date").parquet(archive_path)
    location = Folder(stage.spark, archive_path).location
    stage.folder.write_once(
        _ARCHIVED_TO_PREFIX + hashlib.sha256(location.encode()).hexdigest()[:16],
        location,
    )
    stage.rewrite(parts, staged.filter(~is_archivable))
    return row_count


def summarize_storage_by_date(stage: Stage, archive_path: str) -> DataFrame:
    """Summarize row counts, id ranges and payload sizes per load date for the stage and its archive."""
    staged = _with_load_date(stage.read()).withColumn("store_name", F.lit("stage"))
    archived = read_archive(stage, archive_path).withColumn(
        "store_name", F.lit("archive")
    )
    return (
        staged.unionByName(archived)
        .groupBy("store_name", "load_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~F.col("is_processed")).alias("pending_rows"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).alias(
                "payload_bytes"
            ),
        )
    )


def _with_load_date(df: DataFrame) -> DataFrame:
    return df.withColumn("load_date", F.col("load_dts").cast("date"))

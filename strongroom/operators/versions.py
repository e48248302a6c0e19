"""SCD Type 2 versioning: convert timestamped observations into validity intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.times import OPEN_END, timestamp_literal
from strongroom.operators.ordering import (
    SkewAwareWindow,
    following,
    previous_value,
    running_sum,
)


def build_versions(
    observations: DataFrame,
    key: str,
    tiebreakers: Sequence[str],
    version_increment: Column | None = None,
) -> DataFrame:
    """Keep observations that change their key's `hash_diff`, and add `version_no`, `valid_to` and `is_active`.

    Observations are ordered by `valid_from`, which must not be null, then by `tiebreakers`. To continue numbering
    from an existing version, pass it as an observation whose `version_increment` is its version number.
    """
    window = SkewAwareWindow.of(observations, [key], ["valid_from", *tiebreakers])
    lagged_df = window.scan(observations, earlier_diff=previous_value("hash_diff"))
    changes = lagged_df.filter(~F.col("hash_diff").eqNullSafe(F.col("earlier_diff")))
    versioned_df = window.scan(
        changes,
        version_no=running_sum(
            F.lit(1) if version_increment is None else version_increment
        ),
        next_from=following("valid_from"),
    )
    validity_cols = _validity_columns(F.col("next_from").isNull(), F.col("next_from"))
    return versioned_df.select(*observations.columns, "version_no", *validity_cols)


def close_versions(
    versions: DataFrame, key: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """End-date each version at its key's next `valid_from`, leaving only the latest active. Nulls sort first."""
    df = versions.drop("valid_to", "is_active")
    with_next_df = SkewAwareWindow.of(df, [key], ["valid_from", *tiebreakers]).scan(
        df.withColumn("start", F.struct("valid_from")), successor=following("start")
    )
    return with_next_df.select(
        *df.columns,
        *_validity_columns(F.col("successor").isNull(), F.col("successor.valid_from"))
    )


def _validity_columns(is_latest: Column, next_valid_from: Column) -> list[Column]:
    return [
        F.when(is_latest, timestamp_literal(OPEN_END))
        .otherwise(next_valid_from)
        .alias("valid_to"),
        is_latest.alias("is_active"),
    ]

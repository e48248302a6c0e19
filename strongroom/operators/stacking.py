"""Helpers to union multiple DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames like `union_all`, adding each one's name in a leading `label_col` column."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )

"""Skew-aware joins from a large fact table to a lookup table with one row per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.operators.skew import find_hot_keys, key_hash

# Maximum number of rows to broadcast. Rows hold hashes and short attributes, about `ROW_BYTES` bytes each.
MAX_BROADCAST_ROWS_SETTING = "spark.strongroom.maxBroadcastRows"
_DEFAULT_MAX_BROADCAST_ROWS = 500_000
ROW_BYTES = 100


def max_broadcast_rows(spark: SparkSession) -> int:
    return int(
        spark.conf.get(MAX_BROADCAST_ROWS_SETTING, str(_DEFAULT_MAX_BROADCAST_ROWS))
    )


def fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    return row_count <= max_broadcast_rows(spark)


def lookup(
    facts: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    how: str = "left",
    *,
    table_rows: int | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to `lookup_df` with a `left`, `inner`, `left_semi` or `left_anti` join.

    The lookup table is broadcast if its row count is within the limit. Otherwise the fact rows of each hot key,
    including the null key, are salted across as many tasks as needed, and the matching lookup row is replicated
    to each. The salt is a hash of the entire fact row, so it is deterministic across task retries.

    Two optional hints save work: `table_rows` is a known upper bound on the lookup table's row count, and
    `keys_like` is a DataFrame with roughly the same key distribution as `facts` that is cheaper to sample.
    """
    key = [key] if isinstance(key, str) else list(key)
    if fits_broadcast(
        facts.sparkSession, lookup_df.count() if table_rows is None else table_rows
    ):
        return facts.join(F.broadcast(lookup_df), key, how)
    return salted_join(
        facts,
        lookup_df,
        key,
        how,
        find_hot_keys(facts if keys_like is None else keys_like, key),
    )


def lookup_all(
    facts: DataFrame, lookup_dfs: Mapping[str, DataFrame], keys_like: DataFrame
) -> DataFrame:
    """Left join each lookup table on its key column, sampling `keys_like` once to find the hot keys for all joins."""
    shuffle_keys = [
        key
        for key, lookup_df in lookup_dfs.items()
        if not fits_broadcast(facts.sparkSession, lookup_df.count())
    ]
    hot_keys = (
        find_hot_keys(
            keys_like.select(F.explode(F.array(*shuffle_keys)).alias("key")), ["key"]
        )
        if shuffle_keys
        else {}
    )
    for key, lookup_df in lookup_dfs.items():
        if key in shuffle_keys:
            facts = salted_join(facts, lookup_df, [key], "left", hot_keys)
        else:
            facts = facts.join(F.broadcast(lookup_df), key, "left")
    return facts


def salted_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    key: list[str],
    how: str,
    hot_keys: dict[int, int],
) -> DataFrame:
    """Run the shuffle join variant of `lookup`, salting the precomputed `hot_keys`."""
    if not hot_keys:
        return facts.join(lookup_df, key, how)
    hot_hashes = sorted(hot_keys, key=hot_keys.get, reverse=True)
    salt_count_map = F.expr(
        "map({})".format(
            ", ".join(
                f"{hash_code}L, {hot_keys[hash_code]}" for hash_code in hot_hashes
            )
        )
    )
    salt_count = F.when(
        key_hash(key).isin(hot_hashes), salt_count_map[key_hash(key)]
    ).otherwise(1)
    salted_df = facts.withColumn("_salt", F.pmod(_row_hash(facts), salt_count))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns. Maps and variants are cast to strings because Spark cannot hash them."""

    def to_hashable(name: str, dtype: str) -> Column:
        column = F.col("`{}`".format(name.replace("`", "``")))
        return (
            column.cast("string") if "map<" in dtype or "variant" in dtype else column
        )

    return F.hash(*(to_hashable(name, dtype) for name, dtype in df.dtypes))

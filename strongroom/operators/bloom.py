"""A Bloom filter stored as a table, so that its size is not limited by a single machine's memory.

Implements the blocked Bloom filter of Putze, Sanders and Singler (2007): all bits for a key fall in one block,
stored here as a row of four 64-bit words. The filter is built with a `bit_or` aggregation and probed with an
equi-join. At 16 keys per block it uses about 2.5 bytes per key, with a false positive rate of about 0.15%.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.operators.lookup import ROW_BYTES, lookup

_KEYS_PER_BLOCK = 16
_BLOCK_BYTES = 50
_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")


def required_blocks(num_keys: int) -> int:
    return num_keys // _KEYS_PER_BLOCK + 1


def equivalent_row_count(num_blocks: int) -> int:
    """Return the number of typical table rows that take as much space as a filter with `num_blocks` blocks."""
    return -(-num_blocks * _BLOCK_BYTES // ROW_BYTES)


def build_filter(
    df: DataFrame, key: Sequence[str], num_blocks: int | None = None
) -> DataFrame:
    """Build a Bloom filter on `key`, with one row per non-empty block and the total block count in `blocks`."""
    num_blocks = num_blocks or required_blocks(df.count())
    word_aggs = [F.bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()]
    return (
        df.groupBy(_block_index(key, num_blocks).alias("block"))
        .agg(*word_aggs)
        .withColumn("blocks", F.lit(num_blocks))
    )


def probe_filter(
    df: DataFrame,
    key: Sequence[str],
    bloom_df: DataFrame,
    num_blocks: int | None = None,
) -> DataFrame:
    """Add a `maybe_stored` column: false if the row's key is definitely not in the filter, otherwise true."""
    if num_blocks is None:
        first_row = bloom_df.select("blocks").first()
        num_blocks = first_row.blocks if first_row else 1
    indexed_df = df.withColumn("block", _block_index(key, num_blocks))
    joined_df = lookup(
        indexed_df,
        bloom_df.drop("blocks"),
        "block",
        table_rows=equivalent_row_count(num_blocks),
    )
    all_bits_set = reduce(
        and_,
        (
            F.col(word).bitwiseAND(mask) == mask
            for word, mask in _bit_masks(key).items()
        ),
    )
    return joined_df.select(
        *df.columns, all_bits_set.eqNullSafe(True).alias("maybe_stored")
    )


def _block_index(key: Sequence[str], num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(num_blocks))


def _bit_masks(key: Sequence[str]) -> dict[str, Column]:
    """Return a two-bit mask for each word. Each bit position comes from six bits of a second hash."""

    def bit_sql(index: int) -> str:
        return f"shiftleft(1L, int(shiftright(xxhash64('bits', {', '.join(key)}), {6 * index}) & 63))"

    return {
        word: F.expr(f"{bit_sql(2 * i)} | {bit_sql(2 * i + 1)}")
        for i, word in enumerate(_WORD_COLUMNS)
    }

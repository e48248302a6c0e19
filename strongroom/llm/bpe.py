"""Byte-level BPE encoding and decoding, implemented as SQL that each Spark task runs in an in-process DuckDB.

A task pre-tokenizes its texts into *words* with the split pattern and encodes each distinct word once. A word starts
as one row per byte. A recursive query joins those rows to the merge table and merges the leftmost lowest-rank pair
in every word until no mergeable pairs remain. Decoding converts ids back to bytes with an ordered aggregation.
"""

import base64
import heapq
import os
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.batches import (
    flatten_to_bytes,
    sizes_to_offsets,
    with_computed_columns,
)

# Pre-tokenization pattern for 50,000-token byte-level vocabularies: splits text into words before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_50k.tiktoken"

# The recursive query scans all of a word's rows once per merge, so its cost is quadratic in word length.
# Longer words use a priority queue, which applies the same merges in the same order.
_MAX_SQL_WORD_LENGTH = 256
_WORD_CACHE_SIZE = 500_000
# The UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]

# Each row also holds the next token. `best` packs a pair's rank (the merged token's id) into the high bits
# and its position into the low bits.
MERGE_PAIRS_SQL = """
WITH RECURSIVE state(word, place, token, following, settled) AS (
    SELECT word, place, token, following, false FROM word_bytes
    UNION ALL (
        WITH unsettled AS NOT MATERIALIZED (SELECT * FROM state WHERE NOT settled),
        ranked AS (
            SELECT word, min(merged::BIGINT << 16 | place) AS best
            FROM unsettled JOIN merges ON token = head AND following = tail
            GROUP BY word
        ),
        chosen AS (SELECT word, (best >> 16)::INTEGER AS merged, (best & 65535)::INTEGER AS spot FROM ranked)
        SELECT word,
               CASE WHEN place > spot THEN place - 1 ELSE place END,
               CASE WHEN place = spot + 1 THEN merged ELSE token END,
               CASE WHEN place = spot - 1 THEN merged ELSE following END,
               spot IS NULL
        FROM unsettled LEFT JOIN chosen USING (word)
        WHERE place IS DISTINCT FROM spot
    )
)
SELECT word, token FROM state WHERE settled ORDER BY word, place
"""

DECODE_IDS_SQL = """
SELECT text, unhex(string_agg(spelling, '' ORDER BY place)) AS decoded, count(*) AS known
FROM text_tokens JOIN spellings USING (token)
GROUP BY text
"""


class Vocabulary(NamedTuple):
    """BPE vocabulary. `tokens` maps each `token` id to its `bytes`; `merges` maps (`head`, `tail`) to `merged`."""

    tokens: pa.Table
    merges: pa.Table
    pattern: str


def build_vocabulary(
    ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    merges = [
        {
            "head": ranks[token[:split_at]],
            "tail": ranks[token[split_at:]],
            "merged": rank,
        }
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    tokens = pa.table(
        {
            "token": pa.array(ranks.values(), pa.int32()),
            "bytes": pa.array(ranks.keys(), pa.binary()),
        }
    )
    merge_schema = pa.schema(dict.fromkeys(("head", "tail", "merged"), pa.int32()))
    return Vocabulary(tokens, pa.Table.from_pylist(merges, merge_schema), pattern)


def read_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a vocabulary file with one Base64 token and its rank per line. Defaults to `RANK_FILE` in $TOKENIZER_DIR."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb"
    ) as rank_file:
        entries = [line.split() for line in rank_file if line.strip()]
    return build_vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add an `ids` column with the token ids of each full text, without special tokens. Does not shuffle.

    Null or empty text yields an empty array. Rows are encoded independently, including duplicates, and empty input
    yields empty output. Other columns are preserved unless an output column has the same name.
    """
    return _apply_codec(
        docs,
        vocabulary,
        text_column,
        "ids array<int>",
        lambda codec, texts: [codec.encode(texts)],
    )


def decode(df: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids") -> DataFrame:
    """Add the `decoded` bytes of each id array: empty for a null array, null if any id is null or unknown."""
    return _apply_codec(
        df,
        vocabulary,
        ids_column,
        "decoded binary",
        lambda codec, ids: [codec.decode(ids)],
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Encode and decode in one pass. `packed_ids` holds the ids in token file format: little-endian 32-bit integers."""

    def encode_and_decode(codec: _Codec, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        buffers = [
            None,
            pa.py_buffer(ids.offsets.to_numpy() * 4),
            pa.py_buffer(ids.values.to_numpy().astype("<u4")),
        ]
        return [
            pa.Array.from_buffers(pa.binary(), len(ids), buffers),
            codec.decode(ids),
        ]

    return _apply_codec(
        docs,
        vocabulary,
        text_column,
        "packed_ids binary, decoded binary",
        encode_and_decode,
    )


def _apply_codec(
    df: DataFrame,
    vocabulary: Vocabulary,
    input_column: str,
    output_ddl: str,
    compute: Callable,
) -> DataFrame:
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    return with_computed_columns(
        df,
        [F.col(input_column)],
        output_ddl,
        lambda: partial(compute, _Codec(*broadcast_vocab.value)),
    )


class _Codec:
    """Per-task BPE codec with a DuckDB connection and a bounded cache of encoded words."""

    def __init__(self, tokens: pa.Table, merges: pa.Table, pattern: str):
        self._split = partial(regex.compile(pattern).findall, concurrent=False)
        self._spaces_start_words = pattern == SPLIT_PATTERN
        self._ranks = dict(
            zip(tokens["bytes"].to_pylist(), tokens["token"].to_pylist())
        )
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(merges).create("merges")
        self._database.from_arrow(tokens).select(
            "token, hex(bytes) AS spelling"
        ).create("spellings")
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if len(self._numbers) > _WORD_CACHE_SIZE:
            self._forget()
        chunks = (
            _split_at_spaces(texts)
            if self._spaces_start_words
            else _to_singleton_lists(texts)
        )
        return _encode_deduplicated(chunks, self._encode_stretches)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        token_counts = pc.list_value_length(ids).fill_null(0)
        tokens = ids.flatten()
        row_indices = np.arange(len(ids), dtype=np.int32)
        index_columns = {
            "text": np.repeat(row_indices, token_counts.to_numpy()),
            "place": np.arange(len(tokens), dtype=np.int32),
        }
        result = self._query(
            DECODE_IDS_SQL, "text_tokens", {**index_columns, "token": tokens}
        )
        result = result.take(pc.index_in(row_indices, result["text"]))
        all_ids_known = pc.equal(result["known"].fill_null(0), token_counts)
        return pc.if_else(
            all_ids_known, result["decoded"].fill_null(b""), None
        ).combine_chunks()

    def _encode_stretches(self, chunks: pa.Array) -> pa.ListArray:
        # Most chunks are just a space followed by letters, so they are already a single word.
        is_word = pc.and_(
            pc.match_substring_regex(chunks, r"^ ?\pL+$"), self._spaces_start_words
        )
        chunks_to_split = _as_list(pc.if_else(is_word, None, chunks))
        word_lists = pa.array(
            [
                None if chunk is None else self._split(chunk)
                for chunk in chunks_to_split
            ],
            pa.list_(pa.string()),
        )
        return _encode_deduplicated(
            pc.coalesce(word_lists, _to_singleton_lists(chunks.cast(pa.string()))),
            self._encode_words,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        cache_indices = pa.array(
            list(map(self._numbers.get, _as_list(words.cast(pa.binary())))), pa.int32()
        )
        uncached_words = _as_list(
            words.filter(cache_indices.is_null()).cast(pa.binary())
        )
        self._learn(uncached_words)
        new_indices = pa.array(
            [self._numbers[word] for word in uncached_words], pa.int32()
        )
        return self._ids.take(
            pc.replace_with_mask(cache_indices, cache_indices.is_null(), new_indices)
        )

    def _forget(self) -> None:
        self._numbers: dict[bytes, int] = {}
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _learn(self, words: list[bytes]) -> None:
        """Encode and cache new words. Words that are already vocabulary tokens skip merging."""
        vocab_words = [word for word in words if word in self._ranks]
        short_words = [
            word
            for word in words
            if word not in self._ranks and len(word) <= _MAX_SQL_WORD_LENGTH
        ]
        long_words = [
            word
            for word in words
            if len(word) > _MAX_SQL_WORD_LENGTH and word not in self._ranks
        ]
        non_sql_ids = [[self._ranks[word]] for word in vocab_words] + [
            _merge_pairs_with_heap(word, self._ranks) for word in long_words
        ]
        self._numbers.update(
            zip(
                short_words + vocab_words + long_words,
                range(len(self._ids), len(self._ids) + len(words)),
            )
        )
        self._ids = pa.concat_arrays(
            [
                self._ids,
                self._contract(short_words),
                pa.array(non_sql_ids, self._ids.type),
            ]
        )

    def _contract(self, words: list[bytes]) -> pa.ListArray:
        data, offsets = flatten_to_bytes(pa.array(words, pa.binary()))
        word_indices = np.repeat(
            np.arange(len(words), dtype=np.int32), np.diff(offsets)
        )
        token_ids = self._byte_ids[data]
        next_token_ids = np.roll(token_ids, -1)
        next_token_ids[offsets[1:] - 1] = -1
        positions = (np.arange(len(data)) - offsets[word_indices]).astype(np.int32)
        columns = {
            "word": word_indices,
            "place": positions,
            "token": token_ids,
            "following": next_token_ids,
        }
        merged = self._query(MERGE_PAIRS_SQL, "word_bytes", columns)
        token_offsets = sizes_to_offsets(
            np.bincount(merged["word"].to_numpy(), minlength=len(words))
        )
        return pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), merged["token"].combine_chunks()
        )

    def _query(self, sql: str, view_name: str, columns: dict) -> pa.Table:
        self._database.register(view_name, pa.table(columns))
        return self._database.sql(sql).to_arrow_table()


def _as_list(values: pa.Array) -> list:
    """Convert to a Python list via NumPy, which is several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def _encode_deduplicated(
    chunks: pa.ListArray, encode_fn: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct chunk once and return the concatenated token ids for each list of chunks."""
    dict_encoded = chunks.values.dictionary_encode()
    chunk_ids = encode_fn(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(
        chunk_ids.offsets.take(chunks.offsets), chunk_ids.values
    )


def _split_at_spaces(texts: pa.Array) -> pa.ListArray:
    """Split texts before each space that is not followed by whitespace.

    These are always word boundaries under `SPLIT_PATTERN`, so the slow regex only has to run on the distinct chunks.
    """
    data, offsets = flatten_to_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[:-1] == 0x20)
    is_boundary[space_indices] = ~np.isin(
        data[space_indices + 1], _WHITESPACE_LEAD_BYTES
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, offsets).astype(np.int32), chunks
    )


def _to_singleton_lists(texts: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1, dtype=np.int32), texts.fill_null("")
    )


def _merge_pairs_with_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return the token ids of one long word. `ends` and `prev_starts` form a doubly linked list of token starts."""
    size = len(word)
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (ranks[word[i : i + 2]], i, i + 2)
        for i in range(size - 1)
        if word[i : i + 2] in ranks
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        for left, right in ((prev_starts[start], end), (start, ends[end])):
            if left >= 0 and right <= size and word[left:right] in ranks:
                heapq.heappush(heap, (ranks[word[left:right]], left, right))
    return [ranks[word[start:end]] for start, end in enumerate(ends[:size]) if end]

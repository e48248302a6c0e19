"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
preserve the input schema and update `n_chars` when they modify the text. Document IDs are integers that identify
texts. Extra columns are passed through regardless of their names, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.llm.columns import word_count
from strongroom.llm.corpus import read_documents
from strongroom.llm.credentials import redact_secrets
from strongroom.llm.language import UNDETERMINED, fit_language_model, identify_language
from strongroom.llm.near_duplicates import drop_near_duplicates
from strongroom.llm.packing import pack_sequences
from strongroom.llm.repeats import remove_repeats
from strongroom.sources.scratch import materialize

MIN_LANGUAGE_SHARE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters, or have no language covering at least half of their words.

    The model is trained on documents with a `lang` label. If there are none, every document with a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    labelled_df = identify_language(_nest_columns(docs), model)
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SHARE
    )
    return _unnest_columns(labelled_df.filter(is_identified), docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the lowest ID from each near-duplicate cluster.

    Null and blank texts form one cluster. Rows with a null ID belong to no cluster and are dropped.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 200 bytes, and drop documents that become empty as a result.

    Texts that were already null or empty are left unchanged.
    """
    deduped_df = remove_repeats(_nest_columns(docs), whole_characters=True)
    deduped_df = deduped_df.filter(
        "size(removed_spans) = 0 OR octet_length(kept_bytes) > 0"
    )
    text = F.when(F.col("text").isNotNull(), F.col("kept_bytes").cast("string"))
    return _unnest_columns(
        deduped_df,
        docs,
        text=text,
        n_chars=_recompute_n_chars(docs, text, F.size("removed_spans") > 0),
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a fixed placeholder. No documents are dropped, and null texts stay null."""
    masked_df = redact_secrets(_nest_columns(docs))
    return _unnest_columns(
        masked_df,
        docs,
        n_chars=_recompute_n_chars(docs, F.col("text"), F.size("secrets") > 0),
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to positions in training sequences, counting words as tokens. Skip documents with no words."""
    return pack_sequences(docs.select("doc_id", word_count("text").alias("n_tokens")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the `documents` table in `sf_dir`, materializing each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Select the ID and text, nesting all non-text columns in a struct so operator outputs can't overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))


def _unnest_columns(
    df: DataFrame, original_df: DataFrame, **overrides: Column
) -> DataFrame:
    overrides = {"text": F.col("text"), **overrides}
    return df.select(
        *(
            overrides.get(name, F.col("row")[name]).alias(name)
            for name in original_df.columns
        )
    )


def _recompute_n_chars(
    original_df: DataFrame, text: Column, is_edited: Column
) -> Column:
    return (
        F.when(is_edited, F.length(text))
        .otherwise(F.col("row.n_chars"))
        .cast(dict(original_df.dtypes).get("n_chars", "long"))
    )

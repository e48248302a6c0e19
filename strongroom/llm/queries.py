"""Queries that run each text operator over a full table in a corpus directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.llm.bpe import read_vocabulary, round_trip
from strongroom.llm.columns import word_count
from strongroom.llm.corpus import read_corpus, read_documents
from strongroom.llm.credentials import SECRET_KINDS, SECRET_PATTERNS, find_secrets
from strongroom.llm.language import fit_language_model, identify_language
from strongroom.llm.near_duplicates import cluster_near_duplicates
from strongroom.llm.packing import pack_sequences
from strongroom.llm.quality import evaluate_quality
from strongroom.llm.repeats import remove_repeats
from strongroom.llm.urls import ALLOW, BLOCK, SiteRule, filter_urls, mine_url_rules

SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of bytes covered by repeated 200-byte substrings, and the SHA-256 of the rest."""
    deduplicated = remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.expr(
            "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
        ).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match counts and digest for known secret patterns, and all `spans` as kind:start:end.

    A pattern's span covers its full match, so the span of an assignment includes the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column) -> Column:
        rank = F.array_position(F.lit(list(SECRET_KINDS)), secret["kind"])
        label = F.concat_ws(":", secret["kind"], secret["match_start"], secret["end"])
        return F.struct(
            secret["match_start"], rank, secret["end"], label.alias("label")
        )

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["label"], ","
        )

    return find_secrets(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        F.array_min("secrets.cost").alias("least_guess_cost"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score, from a model trained without the 25% `held_out` split."""
    docs = read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predictions = identify_language(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~is_held_out))
    )
    num_switches = F.greatest(F.size("lang_spans") - 1, F.lit(0)).cast("long")
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        num_switches.alias("n_switches"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `class_id`: the minimum id in its cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    tokenized = round_trip(
        read_documents(spark, data_dir).select("doc_id", "text"), read_vocabulary()
    )
    return tokenized.select(
        "doc_id",
        F.expr("octet_length(packed_ids) div 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, whether it is too short or repetitive (`base_failed`), and overall result."""
    evaluated = evaluate_quality(read_documents(spark, data_dir))
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id",
        *(
            F.col(f"quality.counts.{name}").cast("long").alias(name)
            for name in count_fields
        ),
        F.arrays_overlap(
            "quality.failed", F.lit(["n_words", "repeat_word_ratio"])
        ).alias("base_failed"),
        "quality.kept",
        F.array_join("quality.failed", ",").alias("failed_rules"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict from `SITE_RULES`, falling back to rules mined from toxic or low-quality pages.

    Pages get their labels by joining `page_id` to `doc_id`.
    """
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    is_blocked = F.greatest(F.col("toxic") == 1, F.col("quality") == 0)
    labels = read_corpus(spark, data_dir, "labels").select(
        F.col("doc_id").alias("page_id"), is_blocked.alias("blocked")
    )
    evaluated = filter_urls(
        pages, mine_url_rules(pages.join(labels, "page_id")), SITE_RULES
    )
    return evaluated.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's placement in training sequences of 512 to 8,192 tokens, counting each word as a token."""
    return pack_sequences(
        read_documents(spark, data_dir).withColumn("n_tokens", word_count("text"))
    )

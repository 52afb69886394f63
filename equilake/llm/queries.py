"""Report queries that each run one operator over a corpus directory.

The directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and, for
toxicity scoring, ``labels.parquet`` (doc_id, toxic).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.llm import (
    bpe,
    language,
    packing,
    pii,
    quality,
    secret_scan,
    simhash,
    toxicity,
)
from equilake.llm.chunks import tokenizer_file
from equilake.llm.columns import with_struct_fields, hex_digits, named_struct
from equilake.llm.sampling import in_fold

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"

PII_KEY_SETTING = "spark.equilake.pii.secret"
_PUBLIC_PII_KEY = "public key for trial runs"

QUALITY_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, "documents").select("doc_id", "text")


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    predictions = language.identify_language(
        docs, language.learn_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packing_manifest(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Map each document's tokens to training sequences of up to 1,024 tokens."""
    tokenizer_path = tokenizer_file(TOKENIZER, tokenizer_dir)
    return packing.pack(_read_texts(spark, corpus_dir), tokenizer_path, keep_ids=False)


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics, a short-or-repetitive flag and whether it is kept."""
    results = quality.check_quality(
        _read_texts(spark, corpus_dir), report=QUALITY_COUNTS
    )
    is_short = F.col("n_words") < quality.MIN_WORDS
    is_repetitive = 100 * F.col("n_repeat_words") > quality.MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (is_short | is_repetitive).alias("base_failed")
    return results.select("doc_id", *QUALITY_COUNTS, base_failed, "kept")


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``.

    Also includes per-kind counts and a digest of the pattern-matched spans.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return F.concat_ws(":", span["kind"], span["start"], span["end"])

        return F.array_join(F.transform(spans, format_span), ",")

    kinds = secret_scan.PATTERN_KINDS
    return secret_scan.scan_secrets(_read_texts(spark, corpus_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def token_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    ranks = bpe.read_ranks(tokenizer_file(RANKS, tokenizer_dir))
    return with_struct_fields(
        _read_texts(spark, corpus_dir), named_struct(ids=bpe.encode("text", ranks))
    ).select(
        "doc_id",
        bpe.token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", ranks), 256).alias("decoded_sha256"),
    )


def pseudonymised_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text with its PII pseudonymised.

    The key is read from ``spark.equilake.pii.secret``. The default key is publicly known and lets
    anyone reverse the pseudonyms, so set your own before sharing the output.
    """
    key = spark.conf.get(PII_KEY_SETTING, _PUBLIC_PII_KEY)
    return pii.pseudonymise(_read_texts(spark, corpus_dir), key).select(
        "doc_id",
        "text",
        F.size("pii_kinds").cast("long").alias("n_pseudonyms"),
        F.array_join("pii_kinds", ",").alias("kinds"),
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = _read_texts(spark, corpus_dir)
    held_out = in_fold("doc_id", 5, 0)
    predictions = toxicity.fit_and_score(
        docs, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_texts(spark, corpus_dir))
    return groups.withColumn("fingerprint", hex_digits(F.col("fingerprint")))

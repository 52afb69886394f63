"""Pipeline that cleans raw documents and packs them into training sequences.

    spark-submit corpus_pipeline.py CORPUS_DIR OUTPUT_DIR

Each stage takes the Spark session, the previous stage's output, and the corpus directory, whose
``documents`` and ``labels`` tables are used to train the models. Every stage except the last
preserves its input columns, and all stages return an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.llm import language, packing, secret_scan, simhash, toxicity
from equilake.llm.chunks import tokenizer_file
from equilake.llm.queries import TOKENIZER, read_table
from equilake.session import build_session, materialize_result

MIN_LANGUAGE_SCORE = 0.2


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, so model outputs cannot overwrite inputs."""
    return docs.select("text", F.struct("*").alias("document"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no corpus language."""
    profiles = language.learn_profiles(read_table(spark, corpus_dir, "documents"))
    identified = language.identify_language(_wrap_rows(docs), profiles)
    return identified.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null and empty texts are kept."""
    tables = (read_table(spark, corpus_dir, name) for name in ("documents", "labels"))
    scored = toxicity.score_toxicity(_wrap_rows(docs), toxicity.fit_toxicity(*tables))
    return scored.filter("predicted = 0").select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the lowest ``doc_id`` in each near-duplicate group.

    Identical rows and empty texts are also deduplicated.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and adjust ``n_chars``, preserving all rows and nulls."""
    text_length = F.coalesce(F.length("text"), F.lit(0))
    redacted = secret_scan.redact_secrets(
        docs.withColumn("n_chars", F.col("n_chars") - text_length)
    )
    return redacted.withColumn("n_chars", F.col("n_chars") + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Return one row of token IDs per training sequence. Null text yields only an end token."""
    return packing.pack(docs, tokenizer_file(TOKENIZER))


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``corpus_dir``.

    Each stage's output is materialized as Parquet in shared scratch space. The next stage reads it
    and deletes it, along with its own intermediate tables, as soon as its own output is written.
    """

    def run_stages(n: int) -> DataFrame:
        if not n:
            return read_table(spark, corpus_dir, "documents")
        name, stage = STAGES[n - 1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(n - 1), corpus_dir), name
        )

    return run_stages(len(STAGES))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument(
        "corpus_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the sequences, by length")
    args = parser.parse_args()
    packing.write_buckets(run(build_session(), args.corpus_dir), args.output_dir)


if __name__ == "__main__":
    main()

"""Check that all operators handle edge-case rows, empty tables and column name collisions."""

import pytest
from pyspark.sql import functions as F

from equilake.llm import (
    bpe,
    kernels,
    language,
    minhash,
    packing,
    pii,
    quality,
    queries,
    secret_scan,
    simhash,
    toxicity,
)
from equilake.llm.chunks import tokenizer_file
from tests.llm.texts import CONFLICTING_COLUMNS, collect_column, prose

ANNOTATORS = {
    "language": lambda df: language.identify_language(df, language.learn_profiles(df)),
    "quality": quality.check_quality,
    "secrets": secret_scan.scan_secrets,
    "redaction": secret_scan.redact_secrets,
    "pseudonyms": lambda df: pii.pseudonymise(df, "key"),
    "toxicity": lambda df: toxicity.score_toxicity(df, toxicity.fit_toxicity(df, df)),
    "minhash": minhash.add_fingerprints,
    "tokens": lambda df: df.withColumn(
        "ids", bpe.encode("text", {bytes([byte]): byte for byte in range(256)})
    ),
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    duplicate_row = (1, prose(1), "north", 0)
    rows = [
        duplicate_row,
        duplicate_row,
        (None, None, None, None),
        (2, "", "north", 1),
        (None, "a", None, 0),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, toxic int"
    )
    extra_columns = dict.fromkeys([*CONFLICTING_COLUMNS, "odd.name"], F.lit("mine"))
    return docs_df.coalesce(2).withColumns(extra_columns)


@pytest.mark.parametrize("name", ANNOTATORS)
def test_annotator_preserves_rows_and_unrelated_columns(odd_docs, name):
    result_df = ANNOTATORS[name](odd_docs)
    rows = result_df.collect()
    assert result_df.columns == odd_docs.columns
    assert [row[:4] for row in rows] == [row[:4] for row in odd_docs.collect()]
    assert rows[0] == rows[1] and rows[0].count("mine") >= len(CONFLICTING_COLUMNS) - 1
    assert ANNOTATORS[name](odd_docs.filter("doc_id < 0")).collect() == []


def test_near_duplicate_groups_returns_one_row_per_input_row(odd_docs):
    groups = (
        simhash.near_duplicate_groups(odd_docs)
        .select("doc_id", "component_id")
        .collect()
    )
    expected = [(1, 1), (1, 1), (2, 2), (None, 2), (None, None)]
    assert sorted(map(tuple, groups), key=str) == expected
    assert simhash.near_duplicate_groups(odd_docs.filter("doc_id < 0")).collect() == []


def test_every_row_is_packed(odd_docs):
    path = tokenizer_file(queries.TOKENIZER)
    sequences = packing.pack(odd_docs, path).collect()
    packed_doc_ids = sorted(
        (row.doc_id for row in sequences if row.start == 0), key=str
    )
    assert packed_doc_ids == [1, 1, 2, None, None]
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    assert packing.pack(odd_docs.filter("doc_id < 0"), path).collect() == []


def test_large_batches_are_sliced_and_invalid_utf8_is_replaced(documents):
    sizes = [0, 3 << 20, 1, 1 << 20, 0, 1 << 20, 5]
    docs_df = documents(*("x" * size for size in sizes)).coalesce(1)
    assert collect_column(docs_df, kernels.apply_to_each(len, "text", "long")) == sizes
    prefiltered_count = kernels.apply_to_each(
        lambda text: text.count("x"), "text", "long", only="xx"
    )
    assert collect_column(docs_df, prefiltered_count) == [
        size if size > 1 else None for size in sizes
    ]
    invalid_utf8 = F.lit(b"a\xff").cast("string")
    assert collect_column(
        documents(""), kernels.apply_to_each(str, invalid_utf8, "string")
    ) == ["a\ufffd"]

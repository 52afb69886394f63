import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from equilake.llm.chunks import tokenizer_file
from equilake.llm.queries import TOKENIZER, read_table
from equilake.session import materialize, scratch_root
from tests.llm.texts import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, insulting, prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

CLEAN_DOCS = {doc_id: prose(doc_id) for doc_id in range(150)} | {150: prose(150, 4000)}
TOXIC_DOCS = {doc_id: insulting(doc_id) for doc_id in range(200, 240)}
UNKNOWN_LANGUAGE_DOCS = {
    300: None,
    301: "",
    302: "12 + 30 = 42",
    303: "совсем другой язык",
}
DUPLICATE_DOCS = {
    400: CLEAN_DOCS[0],
    401: CLEAN_DOCS[1].replace(" ", "\n"),
    402: f"{CLEAN_DOCS[150]} kalo",
}
# A dummy password, not a real credential.
DOCS_WITH_SECRETS = {500: f"{prose(500)} password=made-up-123 kalo"}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    rows = [
        (
            doc_id,
            text,
            None if doc_id in UNKNOWN_LANGUAGE_DOCS else "north",
            "web",
            len(text or ""),
        )
        for doc_id, text in (
            CLEAN_DOCS
            | TOXIC_DOCS
            | UNKNOWN_LANGUAGE_DOCS
            | DUPLICATE_DOCS
            | DOCS_WITH_SECRETS
        ).items()
    ]
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS))
        for doc_id in CLEAN_DOCS | TOXIC_DOCS
        if doc_id % 4
    ]
    spark.createDataFrame(rows, SCHEMA).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return data_dir


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, corpus_dir):
    docs_df = read_table(spark, corpus_dir, "documents")
    docs_df = docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
    for (_, stage), expected_dropped in zip(
        corpus_pipeline.STAGES, (UNKNOWN_LANGUAGE_DOCS, TOXIC_DOCS, DUPLICATE_DOCS, {})
    ):
        before = {row.doc_id: row for row in docs_df.collect()}
        result_df = materialize(stage(spark, docs_df, corpus_dir), "stage")
        after = {row.doc_id: row for row in result_df.collect()}
        assert (
            result_df.dtypes == docs_df.dtypes
            and before.keys() - after.keys() == expected_dropped.keys()
        )
        assert all(
            row == before[doc_id]
            for doc_id, row in after.items()
            if doc_id not in DOCS_WITH_SECRETS
        )
        docs_df = result_df
    assert after[500].text.endswith(" [REDACTED] kalo")
    assert after[500].n_chars == len(after[500].text)


def test_run_deletes_intermediates_and_output_decodes_to_cleaned_corpus(
    spark, corpus_dir
):
    existing_dirs = set(os.listdir(scratch_root(spark)))
    sequences_df = corpus_pipeline.run(spark, corpus_dir)
    (remaining_dir,) = set(os.listdir(scratch_root(spark))) - existing_dirs
    assert "packing" in remaining_dir

    tokenizer = Tokenizer.from_file(str(tokenizer_file(TOKENIZER)))
    token_ids_by_doc = {}
    for row in sorted(sequences_df.collect()):
        token_ids_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert texts == CLEAN_DOCS | {500: f"{prose(500)} [REDACTED] kalo"}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [(None, text, None, None, None) for text in EDGE_CASE_TEXTS]
    rows += [(1, prose(1), None, None, 0)] * 2
    docs_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit(0))
    )
    assert 1 in {row.doc_id for row in stage(spark, docs_df, corpus_dir).collect()}
    assert stage(spark, docs_df.filter("doc_id < 0"), corpus_dir).collect() == []

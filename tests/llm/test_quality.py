import time
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from equilake.llm import quality, queries
from equilake.llm.quality import TextMetrics, Rule
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, collect_column, get_executed_plan, prose

# Synthetic low-quality texts, keyed by the rule each one is designed to fail.
LOW_QUALITY_TEXTS = {
    "few_words": prose(1, 19),
    "repeated_passages": f"{prose(2, 30)} {prose(3, 60)} {prose(2, 30)}",
    "repeated_lines": "".join(f"menu\n{prose(n, 9)}\nhome\n" for n in range(9)),
    "stuttering": " ".join(f"{word} {word}" for word in prose(4).split()),
    "one_word_dominates": " buy ".join(prose(5).split()),
    "symbols": "### ".join(prose(6).split()),
    "capitals": prose(7).upper(),
    "few_letters": " ".join(map(str, range(100, 200))),
    "short_words": " ".join(prose(8).replace(" ", "")),
    "long_words": " ".join(prose(n, 5).replace(" ", "") for n in range(30)),
}


def test_each_rule_rejects_low_quality_text_and_accepts_prose():
    assert [rule.name for rule in quality.RULES] == list(LOW_QUALITY_TEXTS)
    for rule in quality.RULES:
        assert rule.rejects(TextMetrics(text=LOW_QUALITY_TEXTS[rule.name]))
        assert not rule.rejects(TextMetrics(text=prose(9, 20)))


@given(st.lists(st.sampled_from("aaaaab"), max_size=60))
def test_repeated_words_match_brute_force(words):
    windows = [words[start : start + 8] for start in range(len(words) - 7)]
    covered = {
        start + n
        for start, window in enumerate(windows)
        if windows.count(window) > 1
        for n in range(8)
    }
    assert TextMetrics(text=" ".join(words))["n_repeat_words"] == len(covered)


def test_rules_are_ordered_by_rejection_rate_per_cost_and_short_circuit(documents):
    def slow_predicate(metrics):
        time.sleep(0.01)
        return metrics["text"] != "fine"

    rules = [
        Rule("idle", lambda metrics: False),
        Rule("slow", slow_predicate),
        Rule("quick", lambda metrics: metrics["text"] == "bad"),
    ]
    docs_df = documents("bad", "poor", "fine", "bad")
    plan = [
        (step.rule.name, step.rejection)
        for step in quality.plan_cascade(docs_df, rules)
    ]
    assert plan == [("quick", 0.5), ("slow", 0.75), ("idle", 0.0)]
    result_df = quality.check_quality(docs_df, rules)
    assert collect_column(result_df, "rejected_by") == ["quick", "slow", None, "quick"]
    assert get_executed_plan(result_df.where("kept")).count("ArrowEvalPython") == 1


def test_skips_remaining_rules_after_first_rejection(documents):
    rules = [
        Rule("always", lambda metrics: True),
        Rule("broken", lambda metrics: 1 / 0),
    ]
    assert collect_column(
        quality.check_quality(documents("a"), rules, sample_size=0), "kept"
    ) == [False]


def test_verdicts_match_sql(spark, sample_documents, tmp_path):
    texts = [
        *sample_documents.text[:300],
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    sql = (
        Path(queries.__file__)
        .with_name("sql")
        .joinpath("quality_verdicts.sql")
        .read_text()
    )
    expected = duckdb.from_arrow(table).query("documents", sql).to_arrow_table()
    assert_same_rows(queries.quality_verdicts(spark, str(tmp_path)).toArrow(), expected)


def test_additional_rules_agree_with_quality_labels(spark, large_dir):
    labels = pd.read_parquet(f"{large_dir}/labels.parquet")
    actual = queries.quality_verdicts(spark, large_dir).toPandas().merge(labels)
    assert actual.kept[(actual.quality == 1) & ~actual.base_failed].mean() >= 0.99
    assert actual.kept[actual.quality == 0].mean() <= 0.1

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from equilake.session import CHECKPOINT_DIR, default_settings, scratch_dir, scratch_root
from equilake.sources import tables
from equilake.sources.tables import APPEND, REPLACE, PendingWrite, Table, write_tables
from tests.builders import values

SCHEMA = "name string, amount int, year int"


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(records, SCHEMA).coalesce(1)


@pytest.fixture(params=[None, "year"], ids=["plain", "partitioned"])
def table(spark, tmp_path, request):
    return Table(spark, str(tmp_path / "table"), SCHEMA, request.param)


def inject_write_failure(df):
    return df.withColumn("amount", F.raise_error("disk full").cast("int"))


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [
        ("name", "string"),
        ("amount", "int"),
        ("year", "int"),
    ]
    assert table.read().isEmpty()


def test_append_accumulates_rows_and_replace_overwrites_them(table, rows):
    table.append(rows(("a", 1, 2020)))
    table.append(rows(("a", 1, 2020), ("b", 2, 2021)))
    snapshot_df = table.read()
    table.replace(table.read().filter("name = 'b'"))

    assert values(snapshot_df, "name") == ["a", "a", "b"]
    assert values(table.read()) == [("b", 2, 2021)]
    assert len(table.live_folders()) == 1


def test_high_watermark_is_preserved_after_empty_write(table, rows):
    assert table.highest("amount") is None
    for batch in ([("a", 1, 2020)], [("b", 5, 2019), ("c", 4, 2021)], []):
        table.append(rows(*batch))
    assert table.highest("amount") == 5


def test_previous_versions_are_readable_by_label(table, rows):
    table.replace(rows(("a", 1, 2020)), "monday")
    table.replace(rows(("b", 2, 2020)), "tuesday")
    assert values(table.read("monday"), "name") == ["a"]
    with pytest.raises(LookupError):
        table.read("sunday")


def test_staged_rows_are_invisible_until_committed(table, rows):
    staged_write = table.stage(rows(("a", 1, 2020)), APPEND, "first")
    assert table.read().isEmpty() and not table.has("first")
    table.commit(staged_write)
    assert table.read().count() == 1 and table.has("first")


def test_commit_rejects_stale_write(table, rows):
    stale_write = table.stage(rows(("a", 1, 2020)), REPLACE, "slow")
    table.append(rows(("b", 2, 2020)))
    with pytest.raises(RuntimeError, match="has changed"):
        table.commit(stale_write)


def test_failed_upsert_leaves_table_unchanged(table, rows):
    table.append(rows(("a", 1, 2020)))
    with pytest.raises(SparkRuntimeException):
        table.upsert(inject_write_failure(rows(("a", 2, 2020))), ["name"])
    assert values(table.read()) == [("a", 1, 2020)]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, "year")
    table.append(rows(("a", 1, 2020), ("b", 2, 2021), ("c", 3, 2021)), "first")
    table.upsert(rows(("b", None, 2021), ("d", 4, 2022)), ["name"], "second")
    table.upsert(rows(), ["name"], "third")

    assert values(table.read(), "name", "amount") == [
        ("a", 1),
        ("b", None),
        ("c", 3),
        ("d", 4),
    ]
    assert [Path(f).name for f in table.live_folders() if ".first." in f] == [
        "year=2020"
    ]


def test_failed_multi_table_write_commits_nothing(spark, tmp_path, rows):
    healthy_table, failing_table = (
        Table(spark, str(tmp_path / name), SCHEMA) for name in "ab"
    )
    df = rows(("a", 1, 2020))
    with pytest.raises(SparkRuntimeException):
        write_tables(
            [
                PendingWrite(healthy_table, df, APPEND),
                PendingWrite(failing_table, inject_write_failure(df), APPEND),
            ],
            "x",
        )
    assert not healthy_table.writes() and not failing_table.writes()


def test_label_with_path_traversal_is_rejected(table, rows):
    with pytest.raises(ValueError, match="label"):
        table.append(rows(), "../elsewhere")


def test_commit_markers_are_paginated_and_compaction_leaves_one_live_write(
    table, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MARKERS_PER_PAGE", 2)
    for batch_id in range(5):
        table.append(rows(("a", batch_id, 2020)), f"batch-{batch_id}")
    assert [write.number for write in table.writes()] == [1, 2, 3, 4, 5] and table.has(
        "batch-0"
    )
    table.compact()
    assert len(table.live_folders()) == 1 and table.last_write().label == "batch-4"
    assert values(table.read(), "amount") == [0, 1, 2, 3, 4]


def test_scratch_dirs_are_unique_and_under_shared_root(spark):
    first_dir = scratch_dir(spark, "test")
    second_dir = scratch_dir(spark, "test")
    assert first_dir != second_dir and first_dir.startswith(scratch_root(spark))
    assert (
        scratch_root(Mock(**{"conf.get.return_value": "hdfs:///shared"}))
        == "hdfs:///shared"
    )


def test_local_mode_neither_requires_nor_sets_checkpoint_dir():
    local_spark = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "local[2]"}
    )
    local_spark.sparkContext.getCheckpointDir.return_value = None
    assert (
        Path(scratch_root(local_spark)).is_dir()
        and not local_spark.sparkContext.setCheckpointDir.called
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    cluster_spark = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": master}
    )
    cluster_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        scratch_dir(cluster_spark, "test")


def test_default_settings_do_not_override_explicit_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.equilake.unset"
    original_value = spark.conf.get(configured_key)
    with default_settings(spark, {configured_key: "3", unset_key: "yes"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "yes",
        )
    assert spark.conf.get(unset_key, None) is None

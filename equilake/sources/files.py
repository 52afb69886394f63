"""Readers for feeds delivered as CSV or JSON instead of Parquet."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from equilake.sources.schemas import FEEDS

# RFC 4180 with a header. Whitespace is preserved, an empty field is null, and a quoted empty field
# is the empty string.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CORRUPT_RECORD_COLUMN = "unparsed_text"

# Spark reads both empty fields and fields equal to ``nullValue`` as null. The default (the empty
# string) would also turn quoted empty fields into null, so use a sentinel that matches no field.
_CSV_READ_OPTIONS = {"enforceSchema": "false", "nullValue": uuid.uuid4().hex}


def read_csv_feed(
    spark: SparkSession,
    path: str,
    feed: str,
    strict: bool = True,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files with the declared schema of ``feed``, failing on a header mismatch.

    Malformed records also fail the read unless ``strict`` is False, in which case parseable fields
    are kept and the raw text is stored in ``CORRUPT_RECORD_COLUMN``. With ``multiline``, each file
    is read by a single task; otherwise large files are split.
    """
    reader = spark.read.options(**CSV_DIALECT, **_CSV_READ_OPTIONS, multiLine=multiline)
    if strict:
        return reader.csv(path, FEEDS[feed].schema, mode="FAILFAST")
    schema = f"{FEEDS[feed].schema}, {CORRUPT_RECORD_COLUMN} string"
    return reader.csv(
        path, schema, mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN
    )


def read_json_feed(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read JSON Lines with the declared schema of ``feed``, failing on malformed records."""
    return spark.read.json(path, FEEDS[feed].schema, mode="FAILFAST")


READERS = {"csv": read_csv_feed, "json": read_json_feed}

import math
from pathlib import Path

import pytest

from equilake.jobs.ingest import QuoteFiles, ingest_text_files
from equilake.sources.files import CSV_DIALECT
from tests.builders import values
from tests.compare import assert_same_rows

HEADER = "src_seq,ts_code,trade_date,open,close,high,low,vol,amount,landed_on"

# Synthetic records, most of them intentionally malformed.
RECORDS = [
    "1, 1.SZ,20200106,NaN,Infinity,-Infinity,,1,1,2020-01-06",
    '2,"",20191231,1,1,1,1,1,1,2020-01-06',
    "3,,never,1,n/a,1,1,1,1,2020-01-06",
    "4,,never,1,1,1,1,1,1,2020-01-06",
    "5,1.SZ,20200230,1,1,1,1,1,1,2020-01-06",
    "6,1.SZ,20200106,1",
]

# Synthetic forecast text covering edge cases that readers and writers often mishandle.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  padded\t",
        "007",
        "null",
        "\\N",
        "NaN",
        '"',
        '""',
        '"quoted" tail',
        "a,b",
    ),
    *(
        "back\\slash\\",
        '\\"',
        "\n",
        "\r",
        "line\nfeed",
        "cr\ronly",
        "both\r\n",
        "\r\nfirst",
    ),
    *("𠮷岚，厂区。", "#comment", "\ufeffmark", "\u2028", "nul\0byte", "长" * 50_000),
]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quote_records_are_stored_or_quarantined_once(spark, tmp_path, line_end):
    (tmp_path / "quotes.csv").write_bytes(
        line_end.join([HEADER, *RECORDS, ""]).encode()
    )
    files = QuoteFiles(spark, str(tmp_path / "tables"))
    for _ in range(2):
        files.ingest(str(tmp_path / "quotes.csv"), "monday")

    verdicts = [verdict for _, verdict in values(files.read(), "src_seq", "verdict")]
    assert verdicts == ["ok", "ok", "bad_number", "no_code", "bad_date", "bad_number"]
    assert values(files.quotes.read(), "security_id", "close", "low") == [
        ("", 1.0, 1.0),
        (" 1-SZ", math.inf, None),
    ]
    assert {Path(folder).name for folder in files.quotes.live_folders()} == {
        "year=2019",
        "year=2020",
    }
    quarantined_records = dict(
        values(files.quarantine.read(), "src_seq", "record_text")
    )
    assert (
        quarantined_records[3].strip() == RECORDS[2]
        and "20200230" in quarantined_records[5]
    )


def test_forecast_text_round_trips_through_csv_and_json(spark, land, tmp_path):
    edge_values = [None, math.nan, math.inf, -math.inf, 5e-324, 0.1 + 0.2]
    rows = [
        dict.fromkeys(("ts_code", "ann_date", "change_reason"), t)
        for t in EDGE_CASE_TEXTS
    ]
    source_df = land(forecast=rows + [{"p_change_min": n} for n in edge_values]).landed(
        "forecast"
    )
    dirs_by_format = {
        file_format: str(tmp_path / file_format) for file_format in ("csv", "json")
    }
    source_df.repartition(3).write.options(**CSV_DIALECT).csv(dirs_by_format["csv"])
    source_df.repartition(3).write.json(dirs_by_format["json"])

    for _ in range(2):
        ingested_df = ingest_text_files(
            spark, "forecast", dirs_by_format, str(tmp_path / "table")
        ).read()
    for file_format in dirs_by_format:
        actual_df = ingested_df.filter(ingested_df.file_format == file_format).drop(
            "file_format"
        )
        assert_same_rows(actual_df.toArrow(), source_df.toArrow())


def test_header_mismatch_fails_without_committing(spark, tmp_path):
    swapped_header = HEADER.replace("open,close", "close,open")
    (tmp_path / "quotes.csv").write_text(f"{swapped_header}\n{RECORDS[1]}\n")
    with pytest.raises(Exception, match="header does not conform"):
        ingest_text_files(
            spark, "daily", {"csv": f"{tmp_path}/quotes.csv"}, f"{tmp_path}/table"
        )
    assert not (tmp_path / "table" / "_committed").exists()

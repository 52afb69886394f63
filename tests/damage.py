"""A deliberately corrupted copy of the sample feeds. All the bad values are synthetic."""

import math
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from equilake.sources.schemas import DAILY_FEEDS, INPUT_SCHEMAS

BAD_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5, 1.0, 2.0)
BAD_DATES = (
    *(
        None,
        "",
        "20230230",
        "2024-01-15",
        "+2024011",
        " 2024011",
        "20240115\n",
        "２０２４０１１５",
    ),
    *(
        "00000101",
        "09990101",
        "19891231",
        "20240229",
        "20230228",
        "20230731",
        "20231031",
    ),
    *("20240317", "20240318", "20250317", "20260101"),
)
BAD_CODES = (
    None,
    "",
    "NEW.SH",
    "NEW-SH",
    "NEW.SH ",
    "new.sh",
    "𠮷.SZ",
    "ｚ.SZ",
    "NOSUFFIX",
)
BAD_STRINGS_BY_COLUMN = {
    "exchange": (None, "SSE", "SZSE", "BSE", "sse", "S.SE"),
    "is_open": (None, "0", "1", "1 "),
    "list_status": (None, "L", "P", "D", "X"),
    "market": (None, "SW", "SW", "OTH", "sw"),
    "update_flag": (None, "", "0", "1", "10", "2"),
    "is_audit": (None, -1, 0, 1, 2),
    "feed": ("income", "notes"),
}
PROTECTED_COLUMNS = ("src_seq", "bar_id", "landed_on")
CORRUPTION_RATE = 0.04


def _bad_values(field: pa.Field) -> tuple:
    if pa.types.is_floating(field.type):
        return BAD_NUMBERS
    if pa.types.is_date(field.type):
        return (
            None,
            date(999, 1, 1),
            date(2024, 3, 18),
            date(2025, 3, 17),
            date(2026, 1, 1),
        )
    if field.name.endswith("_date"):
        return BAD_DATES
    if field.name.endswith(("_code", "_id")):
        return BAD_CODES
    return BAD_STRINGS_BY_COLUMN.get(field.name, (None, "", " ", "𠮷" * 17))


def _corrupt_rows(
    table_name: str, table: pa.Table, hot_key: str, rng: random.Random
) -> list[dict]:
    # Rows sharing a sequence number must stay identical, so add duplicates after corrupting.
    rows = list({row[table.schema.names[0]]: row for row in table.to_pylist()}.values())
    fields = [field for field in table.schema if field.name not in PROTECTED_COLUMNS]
    for row in rows:
        for field in fields:
            if rng.random() < CORRUPTION_RATE:
                row[field.name] = rng.choice(_bad_values(field))
        if (
            table_name in ("daily", "fin_statements", "valuation_history")
            and rng.random() < 1 / 3
        ):
            row.update(ts_code=hot_key, security_id=hot_key.replace(".", "-"))
    if table_name == "stock_basic":
        valid_row = {
            **table.to_pylist()[0],
            "list_date": "20200101",
            "delist_date": None,
        }
        rows += [
            {**valid_row, "src_seq": -n, "ts_code": code}
            for n, code in enumerate(BAD_CODES)
        ]
    if table_name in (*DAILY_FEEDS, "index_weight"):
        rows += rng.sample(rows, len(rows) // 20)
    rng.shuffle(rows)
    return rows


def write_corrupted_copy(source_dir: str, target_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    hot_key = (
        pq.read_table(Path(source_dir, "daily.parquet"))["ts_code"]
        .drop_null()[0]
        .as_py()
    )
    for name in INPUT_SCHEMAS:
        table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        rows = _corrupt_rows(name, table, hot_key, rng)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)

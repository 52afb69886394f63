"""Synthetic text data and helpers for the tests."""

import random
import re

from pyspark.sql import DataFrame

SYLLABLES = {
    "north": [
        "ka",
        "lo",
        "mi",
        "ru",
        "sen",
        "ta",
        "vi",
        "hel",
        "jär",
        "nen",
        "ssa",
        "kö",
    ],
    "south": [
        "bra",
        "ci",
        "do",
        "gli",
        "zo",
        "pe",
        "qua",
        "fio",
        "ne",
        "ggi",
        "à",
        "cchi",
    ],
}

# Made-up insults.
INSULTS = ["grumbix", "Dorfwad", "twöppet", "snool"]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """score lang_pred predicted kept rejected_by secrets pii_kinds fingerprint ids count
    first component start length shard document key label place language""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "12 345 !?",
    "one",
    "a\0b \x1c\x85\xa0\u2028\u3000 c",
    "𠮷野家 👩‍👩‍👧 İstanbul ǅ ẞ e\u0301 \u212a",
    "it's  they'll\n\n\nThey'RE <|endoftext|>  \n",
    "x" * 30_000,
    "again and " * 40_000,
]


def prose(seed: int, words: int = 120, language: str = "north") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    tokens = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(tokens)


def insulting(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for insult in rng.choices(INSULTS, k=3):
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


def normalized_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def shingles(text: str | None, size: int) -> list[str]:
    words = normalized_words(text)
    starts = range(max(1, len(words) - size + 1)) if words else []
    return [" ".join(words[start : start + size]) for start in starts]


def collect_column(df: DataFrame, column) -> list:
    """Collect a column's values into a list, ordered by ``doc_id``."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda r: r[0])
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

import re

import pytest
from pyspark.sql import functions as F

from equilake.llm.bloom import BlockedBloom
from equilake.llm.url_filter import ALLOW, BLOCK, Rule, canonical_url, filter_urls
from tests.llm.texts import collect_column, get_executed_plan

RULES = [
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
]


@pytest.fixture
def pages(spark):
    return lambda *urls: spark.createDataFrame(
        list(enumerate(urls)), "doc_id long, url string"
    )


def test_equivalent_urls_share_a_canonical_url(pages):
    expected = {
        "https://example.com/a?x=1&y=2": "example.com/a?x=1&y=2",
        "HTTP://me@WWW.Example.com.:443//a/./?y=2&utm_source=z&x=1#top": "example.com/a?x=1&y=2",
        "http://m.example.com/a/index.html?ref=b": "example.com/a",
        "http://m.com:8080/A": "m.com:8080/A",
        "http://example.com": "example.com",
        "example.com/a": None,
        "file:///a": None,
        None: None,
    }
    assert collect_column(pages(*expected), canonical_url("url")) == list(
        expected.values()
    )


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(pages):
    expected = {
        "http://a.Example.NET/en/1?q#f": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", BLOCK),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "http://planet/x": ("planet", "/x", None, ALLOW),
        "http://a.net?/": ("a.net", "", None, ALLOW),
        "x://É.com/to/http://a.net/": ("É.com", "/to/http://a.net/", None, ALLOW),
        "http://example.org/fr/spam": ("example.org", "/fr/spam", "org/fr/", ALLOW),
        "http://www.example.org/spam/": ("www.example.org", "/spam/", None, BLOCK),
        "http://example.org/spam\n": ("example.org", "/spam\n", None, ALLOW),
        "a.net/x": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    spam_url = "https://example.org/spam"
    blocklist = pages(spam_url, spam_url, "https://example.org/fr/spam", None, "")
    result_df = filter_urls(pages(*expected), blocklist, RULES)
    assert collect_column(
        result_df, F.struct("host", "path", "rule", "verdict")
    ) == list(expected.values())
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result_df))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(100_000).select("id", F.col("id").cast("string").alias("key"))
    probed_df = BlockedBloom.of(keys_df.where("id < 10000"), "key").probe(
        keys_df, "key", "hit"
    )
    assert probed_df.where("hit AND id < 10000").count() == 10_000
    assert probed_df.where("hit AND id >= 10000").count() < 300
    assert BlockedBloom.of(keys_df, "key", max_blocks=5).blocks.count() == 5


def test_removes_false_positives_from_saturated_bloom_filter(pages):
    urls = [f"http://example.com/{i}" for i in range(3000)]
    result_df = filter_urls(pages(*urls), pages(*urls[::2]), bits_per_key=1)
    assert collect_column(result_df, "verdict") == [BLOCK, ALLOW] * 1500


def test_handles_duplicates_long_urls_column_collisions_and_empty_inputs(pages):
    long_url = "http://example.com/" + "a/" * 100_000
    page_df = pages(long_url).withColumns(
        dict.fromkeys(["block", "word_0", "verdict"], F.lit(7))
    )
    result_df = filter_urls(page_df.union(page_df), pages(long_url))
    assert (
        collect_column(result_df, F.struct("block", "word_0", "verdict"))
        == [(7, 7, BLOCK)] * 2
    )
    assert collect_column(filter_urls(page_df, pages()), "verdict") == [ALLOW]
    assert filter_urls(pages(), page_df, RULES).isEmpty()


def test_percent_encoding_and_dot_segments_do_not_bypass_blocklist(spark):
    expected = {
        "http://example.com/%62ad/%7epage%2fx?q=%41": True,
        "http://example.com/good/../bad/./~page%2Fx?q=A": True,
        "http://example.com/../bad/a/b/%2E%2e/../~page%2Fx/c/..?q=A": True,
        "http://example.com/bad/~page/x?q=A": False,
        "http://example.com/bad/..x/~page%2Fx?q=A": False,
        "http://example.com/%2562ad/~page%2Fx?q=A": False,
        "http://example.com/%/%6/%zz/..?%": False,
    }
    pages_df = spark.createDataFrame([(url,) for url in expected], "url string")
    blocklist = spark.createDataFrame(
        [("https://example.com/bad/~page%2Fx?q=A",)], "url string"
    )
    result_df = filter_urls(pages_df, blocklist)
    assert dict(result_df.select("url", "listed").collect()) == expected

"""Allow or block pages by URL, using only Spark SQL functions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilake.llm.bloom import BlockedBloom
from equilake.llm.columns import (
    ascii_lower,
    with_struct_fields,
    temp_column_name,
    let,
    named_struct,
)
from equilake.session import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_HOST_NOISE = r"^(?:.*@)?(?:(?:www|m)\.(?=[^.]+\.[^.:]))?|\.?(?::(?:80|443))?$"
_PATH_NOISE = r"/\.?(?=/)|/(?:index\.(?:html?|php))?$"
# Percent-encoded letters, digits and "-._~" are equivalent to their decoded forms (RFC 3986).
_UNRESERVED_ESCAPE = r"^%(?:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"
_TRACKING_PARAMETER = r"^(?:$|(?:utm_\w+|ref|fbclid|gclid)=)"


class Rule(NamedTuple):
    """An allow or block rule for the ``path`` prefix on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS, group), F.lit(""))


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, between the host and ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def _normalise_percent_encoding(part: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase all other escapes."""

    def normalise_escape(token: Column) -> Column:
        escape = F.upper(F.regexp_extract(token, "^%[0-9A-Fa-f]{2}", 0))
        decoded = F.when(
            escape.rlike(_UNRESERVED_ESCAPE),
            F.unhex(escape.substr(2, 2)).cast("string"),
        )
        return F.concat(
            F.coalesce(decoded, escape), F.substr(token, F.length(escape) + 1)
        )

    tokens = F.transform(F.split(part, "(?=%)"), normalise_escape)
    return F.when(part.contains("%"), F.array_join(tokens, "")).otherwise(part)


def _resolve_parent_segments(path: Column) -> Column:
    """Resolve each ``..`` in a path by removing the preceding segment."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.left(acc, F.length(acc) - F.instr(F.reverse(acc), "/"))
        return F.when(segment == "..", parent).otherwise(
            F.concat(acc, F.lit("/"), segment)
        )

    segments = F.filter(F.split(path, "/"), lambda segment: ~segment.isin("", "."))
    return F.when(
        path.contains("/.."), F.aggregate(segments, F.lit(""), apply_segment)
    ).otherwise(path)


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, default port, ``www.`` or ``m.`` prefix, empty and dot segments,
    index file, trailing slash, unnecessary percent-encoding, tracking parameters and fragment.
    The remaining query parameters are sorted.
    """
    host = F.regexp_replace(url_host(url), _HOST_NOISE, "")
    path = F.regexp_replace(
        let(_normalise_percent_encoding(url_path(url)), _resolve_parent_segments),
        _PATH_NOISE,
        "",
    )
    params = F.split(_normalise_percent_encoding(_extract_url_part(url, 3)), "&")
    params = F.filter(params, lambda param: ~param.rlike(_TRACKING_PARAMETER))
    query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
    return F.concat(F.nullif(host, F.lit("")), F.concat_ws("?", path, query))


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest ``rule`` matching ``host`` and ``path`` with its ``verdict``, or null."""
    matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            named_struct(rule=F.lit(rule.name), verdict=F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def flag_blocklisted(
    pages: DataFrame, blocklist: DataFrame, bits_per_key: int = 16
) -> DataFrame:
    """Add ``listed``, true if ``canonical_url`` matches a canonicalised ``url`` in the blocklist.

    Pages ruled out by the Bloom filter are not shuffled. The remaining candidates are verified
    with an exact hash join, where adaptive query execution splits skewed URLs.
    """
    join_key = temp_column_name("entry")
    hit_col = temp_column_name("possible")
    blocked_urls = blocklist.select(canonical_url("url").alias(join_key)).distinct()
    blocked_urls = materialize(blocked_urls, "blocklist")
    probed = BlockedBloom.of(blocked_urls, join_key, bits_per_key).probe(
        pages, "canonical_url", hit_col
    )
    verified = (
        probed.filter(F.col(hit_col))
        .join(
            blocked_urls.hint("shuffle_hash"),
            F.col("canonical_url") == F.col(join_key),
            "left",
        )
        .withColumn("listed", F.col(join_key).isNotNull())
        .drop(join_key)
    )
    bloom_misses = probed.filter(~F.col(hit_col)).withColumn("listed", F.lit(False))
    return bloom_misses.union(verified).drop(hit_col)


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    url: str = "url",
    bits_per_key: int = 16,
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``listed``, ``rule`` and ``verdict`` to pages.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches, a
    page is blocked when its canonical URL matches that of a ``url`` in ``blocklist``, which may be
    of any size. A URL that is null or lacks ``://`` has an empty host and path, is never listed
    and is allowed.
    """
    parts = named_struct(
        host=url_host(url), path=url_path(url), canonical_url=canonical_url(url)
    )
    flagged = flag_blocklisted(
        with_struct_fields(pages, parts), blocklist, bits_per_key
    )
    blocklist_verdict = F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    with_rules = with_struct_fields(flagged, _match_longest_rule(rules))
    return with_rules.withColumn("verdict", F.coalesce("verdict", blocklist_verdict))

"""Detect and redact credentials in text.

The ``assign``, ``access`` and ``hex`` kinds are detected by pattern matching alone. The others are
validated by decoding and parsing each candidate, which avoids false positives on images, checksums,
certificates and placeholders: ``private_key``, ``signed_token``, ``basic_auth``, and ``encoded``
(base64 or hex whose decoded content contains a secret).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.llm.columns import with_struct_fields, named_struct
from equilake.llm.kernels import apply_to_each
from equilake.llm.key_formats import (
    from_base64,
    from_hex,
    is_private_key,
    is_signed_token,
)

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token", "basic_auth", "encoded")

REDACTED = "[REDACTED]"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 6
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")

_PEM_PRIVATE_KEY = re.compile(
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    r"(\s*Proc-Type: 4,ENCRYPTED\s+DEK-Info: [\w-]+,[0-9A-F]{16,32}\s)?"
    r"([A-Za-z0-9+/=\s\\]+)-----END [A-Z ]{0,20}PRIVATE KEY-----"
)
_LINE_BREAK = re.compile(r"\s|\\[rn]")
_JWT = re.compile(r"(?<![\w-])(e[wy][\w-]{18,})\.([\w-]+)\.([\w-]{40,})", re.ASCII)
_BASIC_AUTH = re.compile(r"Basic ([A-Za-z0-9+/]{8,}={0,2})")
_USER_AND_PASSWORD = re.compile(rb"[\w.@-]+:[ -~]+")
_BASE64_BLOB = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")

# Every match above contains one of these patterns, so RE2 can filter out most texts in one pass.
_CANDIDATE_PREFILTER = (
    r"""(?i:passw(?:or)?d|secret|token|api_?key)["']? *[:=]"""
    r"|[A-Za-z0-9+/_-]{20}|PRIVATE KEY|Basic "
)


class Span(NamedTuple):
    """The location of a secret as zero-based code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for match in _ASSIGN.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
            yield Span("assign", *match.span())
    yield from (Span("access", *match.span()) for match in _ACCESS.finditer(text))
    yield from (Span("hex", *match.span()) for match in _HEX.finditer(text))


def _classify_blob(blob: str) -> str | None:
    """Return the kind of secret in a hex or base64 blob, or None if it has none.

    Each decoding step shrinks the input, so nested encodings of any depth take linear time.
    """
    for data in (from_hex(blob), from_base64(blob)):
        if is_private_key(data):
            return "private_key"
        if data.isascii() and any(
            span.kind != "hex" for span in find_secrets(data.decode())
        ):
            return "encoded"
    return None


def _find_structured_spans(text: str) -> Iterator[Span]:
    for match in _PEM_PRIVATE_KEY.finditer(text):
        data = from_base64(_LINE_BREAK.sub("", match[2]))
        # A fully encrypted key cannot be parsed, so only check its length and block alignment.
        if (
            (len(data) >= 64 and len(data) % 8 == 0)
            if match[1]
            else is_private_key(data)
        ):
            yield Span("private_key", *match.span())
    for match in _JWT.finditer(text):
        if is_signed_token(*map(from_base64, match.groups())):
            yield Span("signed_token", *match.span())
    for match in _BASIC_AUTH.finditer(text):
        if _USER_AND_PASSWORD.fullmatch(from_base64(match[1])):
            yield Span("basic_auth", *match.span(1))
    for match in _BASE64_BLOB.finditer(text):
        if kind := _classify_blob(match[0]):
            yield Span(kind, *match.span())


def find_secrets(text: str) -> list[Span]:
    """Return the secret spans in a text, sorted by start offset and then by kind.

    A validated span that is contained in another validated span is omitted.
    """
    spans = list(_find_pattern_spans(text))
    max_end = 0
    for span in sorted(
        _find_structured_spans(text), key=lambda span: (span.start, -span.end)
    ):
        if span.end > max_end:
            spans.append(span)
            max_end = span.end
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``secrets`` array column with the spans found in the full text, without a shuffle.

    Spans of different kinds may overlap. Null or empty text yields an empty array.
    """
    spans_type = "array<struct<kind: string, start: long, end: long>>"
    spans = apply_to_each(find_secrets, text, spans_type, only=_CANDIDATE_PREFILTER)
    return with_struct_fields(
        docs, named_struct(secrets=F.coalesce(spans, F.array().cast(spans_type)))
    )


def redact_secrets(
    docs: DataFrame, text: str = "text", marker: str = REDACTED
) -> DataFrame:
    """Replace each secret in the ``text`` column with ``marker``, merging overlapping spans.

    Nulls and texts without secrets are left unchanged.
    """

    def redact(value: str) -> str | None:
        segments, max_end = [], 0
        for span in find_secrets(value):
            if span.start >= max_end:
                segments.append(value[max_end : span.start])
            max_end = max(max_end, span.end)
        return marker.join([*segments, value[max_end:]]) if segments else None

    redacted = apply_to_each(redact, text, "string", only=_CANDIDATE_PREFILTER)
    return with_struct_fields(docs, named_struct(**{text: F.coalesce(redacted, text)}))

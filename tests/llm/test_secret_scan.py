"""Tests for secret scanning. All keys, tokens and passwords are synthetic and grant no access."""

import base64
import hashlib
import re
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from equilake.llm import queries
from equilake.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.llm.texts import EDGE_CASE_TEXTS, collect_column


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    size = (
        bytes([len(body)])
        if len(body) < 128
        else b"\x82" + len(body).to_bytes(2, "big")
    )
    return bytes([tag]) + size + body


def encode_der_integers(*values: int) -> list[bytes]:
    return [
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1, "big"))
        for value in values
    ]


def encode_ssh_strings(*values: bytes) -> bytes:
    return b"".join(len(value).to_bytes(4, "big") + value for value in values)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_pem(data: bytes, label: str = "PRIVATE KEY", header: str = "") -> str:
    body = textwrap.fill(b64(data), 64)
    return f"-----BEGIN {label}-----\n{header}{body}\n-----END {label}-----"


def build_jwt(header: bytes, signature_size: int) -> str:
    parts = (header, b'{"sub":"nobody"}', bytes(range(200, 200 + signature_size)))
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


P, Q = 2**521 - 1, 2**607 - 1
KEY_ALGORITHM_ID = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
ENCRYPTION_ALGORITHM_ID = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))
)
RSA_KEY = encode_der(0x30, *encode_der_integers(0, P * Q, 65537, 3, P, Q, 5, 7, 11))
EC_KEY = encode_der(0x30, *encode_der_integers(1), encode_der(4, bytes(range(32))))
PKCS8_KEY = encode_der(
    0x30,
    *encode_der_integers(0),
    KEY_ALGORITHM_ID,
    encode_der(4, encode_der(4, bytes(range(32)))),
)
SSH_KEY = (
    b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(b"a", b"b")
)
ENCRYPTED_PEM_HEADER = (
    "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00112233445566778899AABBCCDDEEFF\n\n"
)
ACCESS_KEY = "AKIA" + "MADEUP23" * 2

VALID_SECRETS = {
    encode_pem(RSA_KEY, "RSA PRIVATE KEY"): "private_key",
    encode_pem(PKCS8_KEY).replace("\n", "\\n"): "private_key",
    encode_pem(SSH_KEY, "OPENSSH PRIVATE KEY"): "private_key",
    encode_pem(
        encode_der(0x30, ENCRYPTION_ALGORITHM_ID, encode_der(4, bytes(64))),
        "ENCRYPTED PRIVATE KEY",
    ): "private_key",
    encode_pem(
        bytes(range(128, 256)), "RSA PRIVATE KEY", ENCRYPTED_PEM_HEADER
    ): "private_key",
    b64(EC_KEY): "private_key",
    encode_der(0x30, *encode_der_integers(1), encode_der(4, b"\xab" * 32))
    .hex()
    .upper(): "private_key",
    build_jwt(b'{"alg":"HS256","typ":"JWT"}', 32): "signed_token",
    b64(b"password = made-up-value"): "encoded",
    b64(b64(ACCESS_KEY.encode()).encode()): "encoded",
}

INVALID_SECRETS = [
    encode_pem(RSA_KEY[:-3], "RSA PRIVATE KEY"),
    encode_pem(
        encode_der(0x30, *encode_der_integers(0, P * Q + 2, 65537, 3, P, Q, 5, 7, 11))
    ),
    encode_pem(SSH_KEY + b"x", "OPENSSH PRIVATE KEY"),
    "-----BEGIN PRIVATE KEY-----\nyour key here\n-----END PRIVATE KEY-----",
    encode_pem(
        encode_der(0x30, KEY_ALGORITHM_ID, encode_der(3, bytes(33))), "PUBLIC KEY"
    ),
    build_jwt(b'{"alg":"HS256","typ":"JWT"}', 33),
    build_jwt(b'{"alg":["HS256"],"x":1}', 32),
    build_jwt(b'{"not json at all........', 32),
    b64(b"just an ordinary sentence in base64"),
    b64(bytes(range(100, 220))),
    "Basic understanding of tokens: few",
]


def reference_secret_spans(text: str) -> list[tuple[str, int, int]]:
    keywords = "(?ai:password|passwd|secret|token|api_?key)"
    patterns = {
        "assign": (keywords + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in patterns.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("secret", VALID_SECRETS, ids=range(len(VALID_SECRETS)))
def test_valid_secret_is_reported_as_single_span(secret):
    assert find_secrets(f"𠮷é {secret} end") == [
        (VALID_SECRETS[secret], 3, 3 + len(secret))
    ]


@pytest.mark.parametrize("text", INVALID_SECRETS, ids=range(len(INVALID_SECRETS)))
def test_invalid_secret_is_not_reported(text):
    assert find_secrets(text) == []


TEXT_FRAGMENTS = [
    "token",
    "TO\u212aEN",
    "Api_Key",
    "=",
    ": ",
    "'",
    " ",
    "abc",
    "AKIA",
    "0a" * 6,
    "B" * 8,
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_regex_spans_match_reference(text):
    regex_spans = [span for span in find_secrets(text) if span.kind in PATTERN_KINDS]
    assert regex_spans == reference_secret_spans(text)


def test_prefilter_has_no_false_negatives(documents):
    texts = [
        *VALID_SECRETS,
        *EDGE_CASE_TEXTS,
        "Basic " + b64(b"me:made-up"),
        "PassWd' : 123456",
        ACCESS_KEY,
    ]
    actual = collect_column(scan_secrets(documents(*texts)), "secrets")
    assert [list(map(tuple, spans)) for spans in actual] == [
        find_secrets(t or "") for t in texts
    ]
    assert [spans[0].kind for spans in actual[-3:]] == [
        "basic_auth",
        "assign",
        "access",
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(documents):
    texts = [
        f"é token={'ab' * 12}, {ACCESS_KEY}\n{encode_pem(EC_KEY)}",
        *INVALID_SECRETS,
        *EDGE_CASE_TEXTS,
    ]
    redacted = collect_column(redact_secrets(documents(*texts)), "text")
    assert redacted == ["é [REDACTED], [REDACTED]\n[REDACTED]", *texts[1:]]


def test_sample_corpus_spans_match_reference(spark, sample_dir, sample_documents):
    def build_expected_row(text: str) -> tuple:
        spans = reference_secret_spans(text)
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        counts = [[span[0] for span in spans].count(kind) for kind in PATTERN_KINDS]
        return *counts, hashlib.sha256(serialised.encode()).hexdigest(), serialised

    actual = sorted(queries.secret_spans(spark, sample_dir).collect())
    assert [row[1:] for row in actual] == list(
        map(build_expected_row, sample_documents.text)
    )
    assert any(row.spans for row in actual)

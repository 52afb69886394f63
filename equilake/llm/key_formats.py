"""Structural validation to distinguish private keys and signed tokens from other random bytes."""

from __future__ import annotations

import base64
import json

# DER tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OID = 0x06
_SEQUENCE = 0x30
# OID prefixes for password-based encryption: 1.2.840.113549.1.5 and 1.2.840.113549.1.12.
_ENCRYPTION_ARCS = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature sizes, in bytes, for each JSON Web Signature algorithm.
_SIGNATURE_SIZES = {
    **{"HS256": [32], "HS384": [48], "HS512": [64]},
    **{
        "ES256": [64],
        "ES256K": [64],
        "ES384": [96],
        "ES512": [132],
        "EdDSA": [64, 114],
    },
    **{
        f"{family}{bits}": range(128, 1025)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Return empty bytes if invalid."""
    normalised = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(
            normalised + "=" * (-len(normalised) % 4), validate=True
        )
    except ValueError:
        return b""


def from_hex(text: str) -> bytes:
    """Decode a hex string. Return empty bytes if invalid."""
    try:
        return bytes.fromhex(text)
    except ValueError:
        return b""


def _parse_der_elements(data: bytes) -> tuple[list[int], list[bytes]]:
    """Return DER element tags and contents, or empty lists unless they span ``data`` exactly."""
    tags, contents, offset = [], [], 0
    while offset + 2 <= len(data):
        tag, size = data[offset : offset + 2]
        offset += 2
        if size > 0x7F:
            width = size - 0x80
            size = int.from_bytes(data[offset : offset + width], "big")
            offset += width
        tags.append(tag)
        contents.append(data[offset : offset + size])
        offset += size
    return (tags, contents) if offset == len(data) else ([], [])


def _is_der_key(data: bytes) -> bool:
    """Return whether ``data`` is a PKCS #1, DSA, SEC 1 or PKCS #8 private key.

    PKCS #8 keys may be plain or encrypted. Public keys and certificates are rejected.
    """
    outer_tags, outer_contents = _parse_der_elements(data)
    if outer_tags != [_SEQUENCE]:
        return False
    tags, fields = _parse_der_elements(outer_contents[0])
    if tags == [_INTEGER] * 9:
        _, modulus, _, _, prime1, prime2, *_ = (
            int.from_bytes(field, "big") for field in fields
        )
        return modulus == prime1 * prime2 > 0
    if tags == [_INTEGER] * 6:
        return fields[0] == b"\0"
    if tags[:2] == [_INTEGER, _OCTETS]:
        return fields[0] == b"\1" and len(fields[1]) >= 20
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]:
        return (
            _parse_der_elements(fields[1])[0][:1] == [_OID]
            and len(_parse_der_elements(fields[2])[0]) == 1
        )
    if tags == [_SEQUENCE, _OCTETS]:
        algorithm_tags, algorithm_fields = _parse_der_elements(fields[0])
        return algorithm_tags[:1] == [_OID] and algorithm_fields[0].startswith(
            _ENCRYPTION_ARCS
        )
    return False


def _is_openssh_key(data: bytes) -> bool:
    """Return whether ``data`` is an OpenSSH private key.

    Expects the magic bytes, three cipher and KDF strings, a key count of 1, and the public and
    private sections.
    """

    def skip_strings(offset: int, n_strings: int) -> int:
        for _ in range(n_strings):
            offset += 4 + int.from_bytes(data[offset : offset + 4], "big")
        return offset

    if not data.startswith(_OPENSSH_MAGIC):
        return False
    count_offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    return data[count_offset : count_offset + 4] == b"\0\0\0\1" and skip_strings(
        count_offset + 4, 2
    ) == len(data)


def is_private_key(data: bytes) -> bool:
    """Return whether ``data`` is exactly one private key with consistent nested length fields."""
    return _is_der_key(data) or _is_openssh_key(data)


def is_signed_token(header: bytes, payload: bytes, signature: bytes) -> bool:
    """Return whether the payload is non-empty and the signature size fits the header's ``alg``."""
    try:
        return (
            bool(payload)
            and len(signature) in _SIGNATURE_SIZES[json.loads(header)["alg"]]
        )
    except (ValueError, KeyError, TypeError, RecursionError):
        return False

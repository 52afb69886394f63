"""Linear-time byte-level BPE using longest-match backtracking.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the BPE encoding of
its own bytes (Berglund and van der Merwe, 2023). Instead of replaying merges, the encoder picks
the longest token compatible with the previous one and backtracks when none fits.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Mapping
from functools import lru_cache
from pathlib import Path

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from equilake.llm.chunks import SPLIT_PATTERN, ChunkCache
from equilake.llm.kernels import (
    apply_to_slices,
    apply_to_texts,
    concat_ranges,
    cache_per_worker,
    to_byte_buffers,
)

Ranks = Mapping[bytes, int]

PAIR_CACHE_SIZE = 1 << 19

# Start-of-sequence sentinel. The first token must be reachable by merges, like any other.
_START = -1


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read a rank file with one base64 token and its rank per line. The rank is the token id."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class BacktrackingEncoder:
    """BPE encoder for ``ranks``. Bytes are stored as Latin-1 strings, as the automaton requires."""

    def __init__(self, ranks: Ranks):
        self._ids = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._tokens = {rank: token for token, rank in self._ids.items()}
        self._lengths = {rank: len(token) for token, rank in self._ids.items()}
        self._shorter = {
            rank: self._longest_prefix(token) for token, rank in self._ids.items()
        }
        self._automaton = ahocorasick.Automaton()
        for token, rank in self._ids.items():
            self._automaton.add_word(token, (len(token) - 1, rank))
        self._automaton.make_automaton()
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        self._split = regex.compile(SPLIT_PATTERN).findall

    def encode(self, text: str) -> list[int]:
        """Encode text as token ids, without special tokens."""
        ids = []
        for match in self._split(text):
            piece = match.encode().decode("latin-1")
            ids += [self._ids[piece]] if piece in self._ids else self._search(piece)
        return ids

    def _search(self, piece: str) -> list[int]:
        """Encode one piece. Each prefix has a unique encoding, so dead ends are never retried."""
        lengths = self._lengths
        prefix_ids = self._shorter
        is_compatible = self._compatible
        size = len(piece)
        longest_match = [None] * (size + 1)
        for last_pos, (offset, token) in self._automaton.iter(piece):
            longest_match[last_pos - offset] = token
        dead_end = bytearray(size + 1)
        ids, pos, token = [_START], 0, longest_match[0]
        while pos < size:
            if token is None:
                dead_end[pos] = True
                pos -= lengths[ids[-1]]
                token = prefix_ids[ids.pop()]
                continue
            end = pos + lengths[token]
            if dead_end[end] or not is_compatible(ids[-1], token):
                token = prefix_ids[token]
            else:
                ids.append(token)
                pos, token = end, longest_match[end]
        return ids[1:]

    def _longest_prefix(self, token: str) -> int | None:
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        return next(
            (self._ids[prefix] for prefix in prefixes if prefix in self._ids), None
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether merging the two tokens' bytes, lowest rank first, yields the same pair."""
        pair = [
            self._tokens[token_id] for token_id in (left, right) if token_id != _START
        ]
        parts = list("".join(pair))
        while len(parts) > 1:
            ranks = [self._ids.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
            min_rank = min(ranks)
            if min_rank == math.inf:
                break
            merge_index = ranks.index(min_rank)
            parts[merge_index] += parts.pop(merge_index + 1)
        return parts == pair


def encode(text: Column | str, ranks: Ranks) -> Column:
    """Encode each text as token ids, packed into one binary value as little-endian uint32.

    Each ``SPLIT_PATTERN`` match is encoded independently. Special token strings are treated as
    ordinary text, and null or empty text produces no ids. All 256 bytes must have a rank.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    get_cache = cache_per_worker(
        lambda vocab: ChunkCache(BacktrackingEncoder(vocab).encode), dict(ranks)
    )
    return apply_to_texts(lambda texts: get_cache().encode_all(texts), text, "binary")


def _tokens_by_id(ranks: Ranks) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary())


def decode(ids: Column | str, ranks: Ranks) -> Column:
    """Decode packed token ids to bytes. Null decodes to empty bytes; unknown ids raise an error."""
    get_vocab = cache_per_worker(_tokens_by_id, dict(ranks))

    def kernel(packed: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffers(packed)
        tokens = get_vocab().take(data.view("<u4"))
        if tokens.null_count:
            raise IndexError("An id is not in the vocabulary")
        return concat_ranges(tokens, offsets // 4)

    return apply_to_slices(kernel, F.coalesce(ids, F.lit(b"")), "binary")


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in a packed value."""
    return F.shiftright(F.octet_length(ids), 2).cast("long")

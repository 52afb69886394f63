"""Tokenise a corpus with a chunk cache to avoid re-encoding repeated words.

A byte-level BPE tokenizer splits text by ``SPLIT_PATTERN`` and encodes each match independently.
Text can therefore be split at any guaranteed match boundary, and identical chunks have identical
token ids. Ids are packed in the training file format: contiguous little-endian uint32.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from equilake.llm.kernels import from_byte_buffers, concat_ranges, to_byte_buffers

# Pre-tokenisation regex used to train the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ASCII_SPACES = b"\t\n\v\f\r "
# UTF-8 lead bytes of all other characters that a regex engine may treat as whitespace.
_SPACE_LEADS = b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"

CACHED_CHUNKS = 600_000
CACHED_CHUNK_BYTES = 32


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def _is_one_of(data: bytes, members: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in members for byte in range(256))), bool
    )


def find_safe_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text ``offsets`` plus interior split points that preserve all regex matches.

    Splits fall between an ASCII letter and a following ASCII non-letter, and at the last whitespace
    character before a word. A space stays with the word; other whitespace is a separate match.
    """
    text = data.tobytes()
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    is_non_space = ~_is_one_of(text, _ASCII_SPACES + _SPACE_LEADS)
    is_last_space = _is_one_of(text, _ASCII_SPACES)[:-1] & is_non_space[1:]
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[:-2] = is_last_space
    split_mask[1:-1] |= is_last_space & (data[:-1] != ord(" "))
    split_mask[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    split_mask[offsets] = True
    return np.flatnonzero(split_mask)


class ChunkCache(dict):
    """A cache of packed token ids keyed by chunk, cleared when full."""

    def __init__(self, encode: Callable[[str], Sequence[int]]):
        super().__init__()
        self._encode = encode

    def __missing__(self, chunk: bytes) -> bytes:
        ids = self._encode(chunk.decode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(chunk) <= CACHED_CHUNK_BYTES:
            self[chunk] = packed
        return packed

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Return each text's packed ids, with one Python lookup per distinct chunk in the batch."""
        if len(self) > CACHED_CHUNKS:
            self.clear()
        data, offsets = to_byte_buffers(texts)
        split_offsets = find_safe_split_offsets(data, offsets)
        chunks = from_byte_buffers(data, split_offsets).dictionary_encode()
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self.__getitem__, distinct_chunks)), pa.large_binary())
        return concat_ranges(
            ids.take(chunks.indices), np.searchsorted(split_offsets, offsets)
        )

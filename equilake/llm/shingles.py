"""Word shingle hashing."""

from __future__ import annotations

import re
from itertools import chain, islice, repeat, tee

import numpy as np
import xxhash

# Matches a chunk of about 1 MB ending on a word boundary, so large texts are split incrementally.
_STRETCH = re.compile(rb".{1,1000000}\S*", re.DOTALL)


def shingle_hashes(text: str, shingle_words: int, seed: int) -> np.ndarray:
    """Return the XXH64 hash of each space-joined shingle of ``shingle_words`` words, in order.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words yields one shingle, and a text with no words yields none.
    """
    chunks = _STRETCH.finditer(text.encode().lower())
    words = chain.from_iterable(chunk[0].split() for chunk in chunks)
    first_words = list(islice(words, shingle_words))
    iterators = tee(chain(first_words, words), len(first_words))
    shingles = zip(
        *(islice(iterator, offset, None) for offset, iterator in enumerate(iterators))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(seed))
    return np.fromiter(hashes, "<u8")

import numpy as np
import pytest
import xxhash

from equilake.llm import minhash
from equilake.llm.minhash import MinHash, add_fingerprints, as_hex
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_column,
    get_executed_plan,
    prose,
    shingles,
)


def reference_minhash(text: str, config: MinHash) -> str:
    bins: dict[int, int] = {}
    for shingle in set(shingles(text, config.shingle_words)):
        hash_value = xxhash.xxh64_intdigest(shingle.encode(), config.seed)
        bin_id = (hash_value >> 32) * config.bins >> 32
        bins[bin_id] = min(hash_value, bins.get(bin_id, hash_value))
    probe_times = minhash.probe_times(config.bins, config.seed)
    source_bins = [
        (
            bin_id
            if bin_id in bins
            else next(i for i in probe_times[:, bin_id].argsort() if i in bins)
        )
        for bin_id in range(config.bins)
    ]
    salted = np.array(
        [bins[source_bin] + bin_id for bin_id, source_bin in enumerate(source_bins)],
        np.uint64,
    )
    nibbles = "".join(
        f"{value & 15:x}" for value in minhash.splitmix64(salted).tolist()
    )
    return "".join(
        nibbles[start : start + 16][::-1] for start in range(0, len(nibbles), 16)
    )


def likeness(spark, config: MinHash, pairs) -> np.ndarray:
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    pairs_df = spark.createDataFrame(rows, "doc_id long, one string, other string")
    for column in ("one", "other"):
        pairs_df = add_fingerprints(pairs_df, config, column, column)
    return np.array(collect_column(pairs_df, config.likeness("one", "other")))


def test_fingerprints_match_brute_force(documents):
    texts = [
        *EDGE_CASE_TEXTS[3:],
        *(prose(words, words) for words in (4, 5, 6, 40, 300, 5000)),
    ]
    result_df = add_fingerprints(documents(*texts))
    assert collect_column(result_df, as_hex("fingerprint")) == [
        reference_minhash(t, MinHash()) for t in texts
    ]
    assert "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize("bits, words", [(1, 400), (4, 30), (4, 2000), (16, 400)])
def test_jaccard_estimate_is_unbiased(spark, bits, words):
    pairs = [
        [
            f"{prose(n, words)} {prose(seed_offset + n, words // 2)}"
            for seed_offset in (1000, 2000)
        ]
        for n in range(150)
    ]
    shingle_sets = [[set(shingles(text, 5)) for text in pair] for pair in pairs]
    exact_jaccard = np.array(
        [len(left & right) / len(left | right) for left, right in shingle_sets]
    )
    errors = likeness(spark, MinHash(bits=bits), pairs) - exact_jaccard
    assert abs(errors.mean()) < 0.012 and errors.std() < (0.07 if bits == 1 else 0.04)


def test_similarity_is_one_for_equivalent_texts_and_near_zero_for_unrelated(spark):
    equivalent = [
        (None, ""),
        ("", " \n"),
        ("One  two", "one\ttwo"),
        (prose(1), prose(1)),
    ]
    assert list(likeness(spark, MinHash(), equivalent)) == [1.0] * 4
    unrelated = [
        ("", "one"),
        *((f"word{n}", f"other{n}") for n in range(50)),
        (prose(1), prose(2)),
    ]
    similarities = likeness(spark, MinHash(), unrelated)
    assert similarities.min() == 0 and similarities.max() < 0.08


def test_bits_must_pack_into_whole_longs():
    for kwargs in ({"bits": 3}, {"bins": 20}, {"bins": 0}):
        with pytest.raises(ValueError):
            MinHash(**kwargs)

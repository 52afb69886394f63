import hashlib
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from equilake.llm import bpe, chunks, queries
from equilake.llm.chunks import SPLIT_PATTERN, ChunkCache, tokenizer_file
from tests.llm.texts import EDGE_CASE_TEXTS, collect_column

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXT = st.text(
    "  \n\n\t\r'stdelrvmA1.,é中👧\x00\x1c\x85\xa0©\u1680\u2003—\u3000あ"
)


def build_tiktoken_encoding(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module", params=[queries.RANKS, "byte_bpe_multi_50k.tiktoken"])
def vocabulary(request):
    ranks = bpe.read_ranks(tokenizer_file(request.param))
    return ranks, bpe.BacktrackingEncoder(ranks), build_tiktoken_encoding(ranks)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(EDGE_CASE_TEXT | st.text(st.characters(max_codepoint=0x52F)), min_size=1)
)
def test_chunked_backtracking_encoder_matches_tiktoken(vocabulary, texts):
    _, encoder, reference = vocabulary
    actual = ChunkCache(encoder.encode).encode_all(pa.array(["skipped", *texts])[1:])
    assert actual.to_pylist() == [
        pack_token_ids(reference.encode_ordinary(text)) for text in texts
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=14),
    st.text("ab", max_size=60),
)
def test_encoder_matches_tiktoken_for_arbitrary_ranks(tokens, text):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    assert bpe.BacktrackingEncoder(ranks).encode(text) == build_tiktoken_encoding(
        ranks
    ).encode_ordinary(text)


def test_lookups_scale_linearly_with_chunk_length(vocabulary):
    encoder, lookups = vocabulary[1], []
    for repeats in (1000, 4000):
        encoder._compatible.cache_clear()
        encoder.encode("thereinandon" * repeats)
        lookups.append(sum(encoder._compatible.cache_info()[:2]))
    assert lookups[1] <= 4.1 * lookups[0]


def test_chunk_cache_is_cleared_when_full(monkeypatch):
    monkeypatch.setattr(chunks, "CACHED_CHUNKS", 2)
    cache = ChunkCache(bpe.BacktrackingEncoder(SINGLE_BYTE_RANKS).encode)
    cache.encode_all(pa.array(["a b c d"]))
    assert (
        cache.encode_all(pa.array(["e"])).to_pylist() == [pack_token_ids([101])]
        and len(cache) == 1
    )


def test_edge_case_texts_round_trip(documents, vocabulary):
    ranks, _, reference = vocabulary
    encoded_df = documents(*EDGE_CASE_TEXTS).withColumn(
        "ids", bpe.encode("text", ranks)
    )
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert collect_column(encoded_df, "ids") == [
        pack_token_ids(reference.encode_ordinary(text)) for text in texts
    ]
    assert collect_column(encoded_df, bpe.decode("ids", ranks)) == [
        text.encode() for text in texts
    ]


def test_rejects_incomplete_vocabulary_and_unknown_token_ids(documents):
    with pytest.raises(ValueError):
        bpe.encode("text", {b"a": 0})
    with pytest.raises(PythonException):
        collect_column(
            documents("a"),
            bpe.decode(F.lit(pack_token_ids([256])), SINGLE_BYTE_RANKS | {b"ab": 257}),
        )


def test_sample_corpus_digests_match_tiktoken(spark, sample_dir, sample_documents):
    reference = build_tiktoken_encoding(bpe.read_ranks(tokenizer_file(queries.RANKS)))

    def build_expected_row(text: str) -> tuple:
        ids = reference.encode_ordinary(text)
        return len(ids), *(
            hashlib.sha256(x).hexdigest() for x in (pack_token_ids(ids), text.encode())
        )

    actual = sorted(queries.token_round_trip(spark, sample_dir).collect())
    assert [row[1:] for row in actual] == list(
        map(build_expected_row, sample_documents.text)
    )

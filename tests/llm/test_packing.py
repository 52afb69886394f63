import struct
import zlib
from itertools import groupby

import pytest
from tokenizers import Tokenizer

from equilake.llm import packing, queries
from equilake.llm.chunks import tokenizer_file
from tests.llm.texts import EDGE_CASE_TEXTS, prose


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(queries.TOKENIZER)


def assert_packed(
    rows: list, texts: dict[int, str | None], tokenizer_path, max_length: int = 1024
) -> None:
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    tokenizer.encode_special_tokens = True
    assert {row.doc_id for row in rows} == texts.keys()
    for doc_id, sequences in groupby(sorted(rows), lambda row: row.doc_id):
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        start = 0
        for sequence in sequences:
            length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
            expected = struct.pack(f"<{length}I", *ids[start : start + length])
            assert sequence[1:5] == (start, length, zlib.crc32(expected), len(ids))
            assert (
                sequence.offset == 0
                and sequence.asDict().get("ids", expected) == expected
            )
            start += length
        assert start == len(ids)

    sorted_rows = sorted(rows, key=lambda row: (-row.length, row.bucket_index))
    assert [row.sequence_id for row in sorted_rows] == list(range(len(rows)))
    for _, bucket in groupby(sorted_rows, lambda row: row.length):
        indices = [row.bucket_index for row in bucket]
        assert indices == list(range(len(indices)))


@pytest.mark.parametrize("max_length", [64, 1024])
def test_packs_each_token_once_without_padding(documents, path, max_length):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 900, "south"),
        " a" * 1023,
        " a" * 1024,
        "Größe×2 à l'été",
    ]
    rows = packing.pack(documents(*texts), path, max_length, shards=3).collect()
    assert_packed(rows, dict(enumerate(texts)), path, max_length)


def test_sample_corpus_manifest_matches_reference(
    spark, sample_dir, sample_documents, path
):
    rows = queries.packing_manifest(spark, sample_dir).collect()
    assert_packed(rows, dict(zip(sample_documents.doc_id, sample_documents.text)), path)


def test_sequence_order_is_independent_of_partitioning(documents, path):
    docs_df = documents(*map(prose, range(20)))
    single_partition, multi_partition = (
        sorted(packing.pack(docs_df.repartition(n), path).collect()) for n in (1, 5)
    )
    assert single_partition == multi_partition


def test_write_buckets_partitions_by_length(documents, path, tmp_path):
    packing.write_buckets(packing.pack(documents(" a" * 4), path), f"{tmp_path}/out")
    assert sorted(partition.name for partition in tmp_path.glob("out/length=*")) == [
        "length=1",
        "length=4",
    ]


def test_rejects_invalid_max_length_and_unsupported_tokenizer(documents, path):
    with pytest.raises(ValueError):
        packing.pack(documents("a"), path, max_length=1000)
    with pytest.raises(ValueError):
        packing.pack(documents("a"), tokenizer_file("word_bpe_49k.json"))

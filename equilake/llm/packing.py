"""Sequence packing by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into full-length sequences, and the remainder is split by the binary
decomposition of its length. Each piece is its own sequence, so none needs padding or crosses a
document boundary. Sequences are bucketed by length so training batches have a constant token count.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from equilake.llm.bpe import token_count
from equilake.llm.chunks import ChunkCache
from equilake.llm.columns import let, named_struct
from equilake.llm.kernels import apply_to_texts, cache_per_worker
from equilake.session import materialize

_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def _byte_level_alphabet() -> list[str]:
    """Return the byte-level alphabet: printable bytes map to themselves, others to U+0100 and up."""
    printable = {byte for byte in range(256) if chr(byte).isprintable()} - {ord(" ")}
    substitutes = iter(range(256, 512))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


def _build_chunk_cache(definition: str) -> ChunkCache:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize_word = tokenizer.model.tokenize
    alphabet = _byte_level_alphabet()

    def encode(chunk: str) -> list[int]:
        # Fast path: a single word can skip pre-tokenization, which dominates tokenizer runtime.
        if _LATIN_WORD.fullmatch(chunk):
            word = chunk.encode().decode("latin-1").translate(alphabet)
            return [token.id for token in tokenize_word(word)]
        return tokenizer.encode(chunk, add_special_tokens=False).ids

    return ChunkCache(encode)


def token_ids(text: Column | str, tokenizer_path: Path | str) -> Column:
    """Encode the full text as packed token ids with a byte-level ``tokenizers`` tokenizer."""
    definition = Path(tokenizer_path).read_text("utf-8")
    tokenizer = Tokenizer.from_str(definition)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    if (
        not is_byte_level
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer is not None
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level tokenizer")
    get_cache = cache_per_worker(_build_chunk_cache, definition)
    return apply_to_texts(lambda texts: get_cache().encode_all(texts), text, "binary")


def split_power_of_two_pieces(ids: Column, max_length: int) -> Column:
    """Split packed token ids into pieces with power-of-two lengths, longest first.

    Each piece is a struct of ``start``, ``length``, ``doc_tokens`` and ``ids``.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    powers = F.lit(
        [max_length >> shift for shift in range(1, max_length.bit_length() + 1)]
    )

    def split_document(doc_token_ids: Column) -> Column:
        n_tokens = token_count(doc_token_ids)

        def build_piece(start: Column, length: Column) -> Column:
            piece_token_ids = F.substring(
                doc_token_ids, (4 * start + 1).cast("int"), 4 * length
            )
            start = start.cast("long")
            length = length.cast("long")
            return named_struct(
                start=start, length=length, doc_tokens=n_tokens, ids=piece_token_ids
            )

        full_lengths = F.array_repeat(
            F.lit(max_length), F.floor(n_tokens / max_length).cast("int")
        )
        remainder_lengths = F.filter(
            powers, lambda length: n_tokens.bitwiseAND(length) != 0
        )
        return F.concat(
            F.transform(
                full_lengths, lambda length, index: build_piece(index * length, length)
            ),
            F.transform(
                remainder_lengths,
                lambda length: build_piece(n_tokens - n_tokens % (2 * length), length),
            ),
        )

    return let(ids, split_document)


def assign_sequence_ids(pieces: DataFrame, shards: int) -> DataFrame:
    """Add ``sequence_id`` (consecutive from 0, longest sequences first) and ``bucket_index``.

    Each bucket is hash-partitioned into ``shards`` that are numbered in parallel. Only the
    per-shard counts go through a single task and are broadcast: at most ``shards`` rows per length.
    """
    piece_hash = F.xxhash64("doc_id", "start")
    pieces = materialize(
        pieces.withColumn("shard", F.pmod(piece_hash, shards)), "pieces"
    )
    global_window = Window.partitionBy(F.lit(0)).orderBy(F.desc("length"), "shard")
    bucket_window = Window.partitionBy("length").orderBy("shard")
    shard_offsets = (
        pieces.groupBy("length", "shard")
        .count()
        .withColumn("sequence_id", F.sum("count").over(global_window) - F.col("count"))
        .withColumn("bucket_index", F.sum("count").over(bucket_window) - F.col("count"))
        .drop("count")
    )
    shard_window = Window.partitionBy("length", "shard").orderBy(
        piece_hash, "doc_id", "start", "ids_crc32"
    )
    row_index = F.row_number().over(shard_window) - 1
    return (
        pieces.join(F.broadcast(shard_offsets), ["length", "shard"])
        .withColumns(
            {name: F.col(name) + row_index for name in ("sequence_id", "bucket_index")}
        )
        .drop("shard")
    )


def pack(
    docs: DataFrame,
    tokenizer_path: Path | str,
    max_length: int = 1024,
    eos_id: int = 0,
    keep_ids: bool = True,
    shards: int = 4096,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Pack documents into one row per sequence, keeping only the input key, as ``doc_id``.

    ``eos_id`` is appended to each document's token ids, so null or empty text yields one sequence
    of length 1. Duplicate rows are packed separately, and null keys stay null. The output has
    ``start`` and ``length`` within the document, ``doc_tokens``, the checksum ``ids_crc32``,
    ``sequence_id``, ``offset`` within the sequence (always 0), ``bucket_index`` among sequences of
    the same length, and the packed ``ids``. Set ``keep_ids=False`` for a manifest without ``ids``.

    Order within a bucket is pseudo-random and independent of input partitioning. Each shard of a
    bucket is sorted by a single task, so increase ``shards`` for larger corpora.
    """
    ids = F.concat(token_ids(text, tokenizer_path), F.lit(eos_id.to_bytes(4, "little")))
    pieces = (
        docs.select(
            F.col(key).alias("doc_id"), F.inline(F.array(named_struct(document=ids)))
        )
        .select(
            "doc_id", F.inline(split_power_of_two_pieces(F.col("document"), max_length))
        )
        .withColumn("ids_crc32", F.crc32("ids"))
    )
    sequences = assign_sequence_ids(pieces if keep_ids else pieces.drop("ids"), shards)
    return sequences.select(
        *("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        "bucket_index",
        *(["ids"] if keep_ids else []),
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences as Parquet, partitioned by length for use in training."""
    sorted_sequences = sequences.sortWithinPartitions("length", "bucket_index")
    sorted_sequences.write.partitionBy("length").parquet(path)

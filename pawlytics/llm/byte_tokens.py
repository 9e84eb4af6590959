"""Byte-level BPE: encoding with a segment tree over byte positions, and decoding.

A text is split by the vocabulary's split pattern, and each match is merged on
its own. Leaf ``i`` of a segment tree holds the rank of the pair that starts
at byte ``i``, and every inner node the smallest rank below it, leftmost on
ties. So the root names the next pair to merge, and a merge changes three
leaves (the pair, its left neighbour, and the swallowed symbol), each with a
logarithmic number of steps.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructField, StructType

from pawlytics.llm.memo import Memo

#: Splits a text into contractions, letters, digits, other signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A run of white space with what follows it: no match of the split pattern reaches over its end.
FRAGMENT_PATTERN = r"\s*+\S++|\s++"
NO_PAIR = 1 << 62
POSITION_BITS = 32


class ByteCodec:
    """Encodes texts to the ids of a ranked byte vocabulary and decodes ids to bytes."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN, remembered: int = 600_000):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        self.fragments = regex.compile(FRAGMENT_PATTERN).findall if pattern == SPLIT_PATTERN else lambda text: [text]
        self.memo = Memo(self.encode_fragment, remembered)

    def encode(self, text: str | None) -> list[int]:
        ids = list(chain.from_iterable(map(self.memo.__getitem__, self.fragments(text or ""))))
        self.memo.trim()
        return ids

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def encode_fragment(self, fragment: str) -> tuple[int, ...]:
        ids: list[int] = []
        for match in self.split(fragment):
            data = match.encode()
            if (rank := self.ranks.get(data)) is not None:
                ids.append(rank)
            else:
                ids += self.merge(data)
        return tuple(ids)

    def merge(self, data: bytes) -> Sequence[int]:
        ranks, n = self.ranks, len(data)
        size = 1 << (n - 1).bit_length()
        tree = [NO_PAIR] * (2 * size)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def pair(start: int, stop: int) -> int:
            rank = ranks.get(data[start:stop])
            return NO_PAIR if rank is None else rank << POSITION_BITS | start

        def put(start: int, value: int) -> None:
            node = size + start
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                node >>= 1
                if other < value:
                    value = other
                if tree[node] == value:
                    return
                tree[node] = value

        tree[size : size + n - 1] = [
            NO_PAIR if (rank := ranks.get(data[i : i + 2])) is None else rank << POSITION_BITS | i for i in range(n - 1)
        ]
        for node in range(size - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right
        while (best := tree[1]) != NO_PAIR:
            start = best & ((1 << POSITION_BITS) - 1)
            swallowed = end[start]
            stop = end[start] = end[swallowed]
            put(swallowed, NO_PAIR)
            if stop < n:
                before[stop] = start
                put(start, pair(start, end[stop]))
            else:
                put(start, NO_PAIR)
            if (previous := before[start]) >= 0:
                put(previous, pair(previous, stop))
        ids, start = [], 0
        while start < n:
            ids.append(ranks[data[start : end[start]]])
            start = end[start]
        return ids


@cache
def _codec(rank_file: bytes, remembered: int = 600_000) -> ByteCodec:
    return ByteCodec(rank_file, remembered=remembered)


def _rank_file(path: str | None) -> bytes:
    """The vocabulary, under a megabyte, read on the driver; Spark ships it with the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def encode(text: Column, rank_path: str | None = None) -> Column:
    """The ids of ``text`` as an array of int; none for a null or empty text. Special tokens are plain text."""
    ranks = _rank_file(rank_path)

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        codec = _codec(ranks)
        return pd.Series([np.array(codec.encode(t), np.int32) for t in texts], dtype="object")

    return ids(text)


def decode(ids: Column, rank_path: str | None = None) -> Column:
    """The bytes that an array of ids stands for; null ids arrays give no bytes."""
    ranks = _rank_file(rank_path)

    @F.pandas_udf("binary")
    def data(arrays: pd.Series) -> pd.Series:
        codec = _codec(ranks)
        return pd.Series([b"" if a is None else codec.decode(a) for a in arrays], dtype="object")

    return data(ids)


def round_trip_digests(documents: DataFrame, rank_path: str | None = None) -> DataFrame:
    """Encodes every text, decodes the ids, and returns a digest of both per row of ``documents``.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas)
    and decoded_sha256 (of the decoded bytes). Encoding and decoding run in one
    pass over each text, so no ids leave the task. A null text counts as
    empty; repeated rows and null ids come back as they are.
    """
    ranks = _rank_file(rank_path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        codec = _codec(ranks)
        rows = []
        for text in texts:
            ids = codec.encode(text)
            rows.append((len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(codec.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", digests("text").alias("digest")).select("doc_id", "digest.*")


def encode_rows(rows: DataFrame, rank_path: str | None = None, at_once: int = 250) -> DataFrame:
    """``rows`` with ``text`` replaced by n_tokens, ids, and lossless: whether the ids decode to the same text.

    A null text has no ids. Only ``at_once`` texts at a time become Python
    strings, their ids leave the task before the next ones, and fewer fragments
    are remembered than where only digests are made, so that a worker needs
    little memory. The other columns pass as they are.
    """
    ranks = _rank_file(rank_path)
    kept = [field for field in rows.schema.fields if field.name != "text"]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks, 50_000)
        for batch in batches:
            for at in range(0, len(batch), at_once):
                some = batch.slice(at, at_once)
                texts = [text or "" for text in some["text"].to_pylist()]
                ids = [codec.encode(text) for text in texts]
                same = [codec.decode(own) == text.encode() for own, text in zip(ids, texts, strict=True)]
                columns = {field.name: some[field.name] for field in kept}
                columns["n_tokens"] = pa.array(map(len, ids), pa.int64())
                columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
                columns["lossless"] = pa.array(same, pa.bool_())
                yield pa.RecordBatch.from_pydict(columns)

    added = [StructField("n_tokens", LongType()), StructField("ids", ArrayType(IntegerType())), StructField("lossless", BooleanType())]
    return rows.mapInArrow(encoded, StructType([*kept, *added]))

"""Alignment of two tokenizers' tokens over the same text, with corpus-wide counts of linked tokens.

Tokens of a byte-level BPE vocabulary (A) and of a SentencePiece vocabulary (B)
cover the same bytes. Wherever a token of each ends at the same byte, the text
can be cut. Divide and conquer finds all cuts: the common end nearest to the
middle is located by bisecting the other side's ends, and both halves are
treated alike, until an interval has no cut left and becomes a group. Two
tokens are linked if their byte ranges overlap, which happens in groups only.

Neither vocabulary has a token that reaches from a word over the space behind
it, so texts are first cut there, and each worker remembers the groups of the
words that it has seen.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawlytics.llm.byte_tokens import SPLIT_PATTERN
from pawlytics.llm.memo import Memo
from pawlytics.llm.piece_tokens import SPACE
from pawlytics.operators.lineage import materialize

#: Ends before a space that follows anything but white space: no token of either vocabulary reaches over it.
FRAGMENTS = re.compile(r"\s*+\S++(?:[^\S ]\s*+\S*+)*+|\s++")
ID_BITS = 32


def common_cuts(ends_a: Sequence[int], ends_b: Sequence[int]) -> list[tuple[int, int]]:
    """The groups of two token sequences over the same bytes, each as the number of A and B tokens up to its end.

    ``ends_a`` and ``ends_b`` are the byte offsets where tokens end, ascending and with the same last one.
    """
    groups, intervals = [], [(0, len(ends_a), 0, len(ends_b))]
    while intervals:
        a, stop_a, b, stop_b = intervals.pop()
        cut = None
        if stop_a - a > 1 and stop_b - b > 1:
            left = (a + stop_a - 2) // 2
            right = left + 1
            while cut is None and (left >= a or right < stop_a - 1):
                for at in (left, right):
                    if a <= at < stop_a - 1:
                        place = bisect_left(ends_b, ends_a[at], b, stop_b - 1)
                        if place < stop_b - 1 and ends_b[place] == ends_a[at]:
                            cut = at + 1, place + 1
                            break
                left, right = left - 1, right + 1
        if cut is None:
            groups.append((stop_a, stop_b))
        else:
            intervals += [(cut[0], stop_a, cut[1], stop_b), (a, cut[0], b, cut[1])]
    return groups


class Aligned(NamedTuple):
    """The tokens of a fragment or text: their numbers, the groups written out, and each link as a << 32 | b."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes


class Aligner:
    """Aligns the tokens of a byte-level BPE file (A) with those of a SentencePiece model (B)."""

    def __init__(self, byte_level: bytes, pieces: bytes, remembered: int = 200_000):
        tokens = self._byte_tokens(json.loads(byte_level))
        self.bytes_a = {i: token for token, i in tokens.items()}
        self.encode_a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={}).encode_ordinary
        model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        if any(SPACE in name.lstrip(SPACE) for name in names):
            raise ValueError("only models without a piece over several words are supported")
        single = [model.piece_to_id(SPACE)]  # the model puts no space before an empty text
        self.encode_b = lambda text: model.encode(text) if text else single
        self.bytes_b = [
            bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)
        ]
        self.memo = Memo(self.align_fragment, remembered)

    @staticmethod
    def _byte_tokens(file: dict) -> dict[bytes, int]:
        """Tokens as bytes with their ids, which must follow the order of the merges."""
        split = file["pre_tokenizer"]
        if file["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError("only plain byte-level BPE files are supported")
        vocabulary = file["model"]["vocab"]
        merges = (m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"])
        if any(x >= y for x, y in pairwise(vocabulary["".join(m)] for m in merges)):
            raise ValueError("token ids must follow the order of the merges")
        # Printable characters stand for their own byte, characters from 256 on for the other bytes in turn.
        others = [b for b in range(256) if b == 32 or not chr(b).isprintable()]
        byte_of = {chr(b): b for b in range(256) if b not in others} | {chr(256 + i): b for i, b in enumerate(others)}
        added = {token["content"] for token in file["added_tokens"]}
        return {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if token not in added}

    def align_fragment(self, fragment: str) -> Aligned | None:
        """The alignment of a fragment, which starts with a space; None if the tokens' bytes are not those of the fragment."""
        a, b, data = self.encode_a(fragment), self.encode_b(fragment[1:]), fragment.encode()
        tokens_a, tokens_b = [self.bytes_a[i] for i in a], [self.bytes_b[i] for i in b]
        if b"".join(tokens_a) != data or b"".join(tokens_b) != data:
            return None
        ends_a, ends_b = list(accumulate(map(len, tokens_a))), list(accumulate(map(len, tokens_b)))
        groups, links, i, j = [], array("q"), 0, 0
        for stop_a, stop_b in common_cuts(ends_a, ends_b):
            groups.append(f"{','.join(map(str, a[i:stop_a]))}|{','.join(map(str, b[j:stop_b]))}")
            while i < stop_a:
                links.append(a[i] << ID_BITS | b[j])
                end_a, end_b = ends_a[i], ends_b[j]
                i, j = i + (end_a <= end_b), j + (end_b <= end_a)
        return Aligned(len(a), len(b), len(groups), ";".join(groups), links.tobytes())

    def align(self, text: str | None) -> Aligned:
        """The alignment of a space and ``text``; nothing for a text that is null, empty or changed by either vocabulary."""
        parts = list(map(self.memo.__getitem__, FRAGMENTS.findall(" " + text))) if text else []
        self.memo.trim()
        if not parts or None in parts:
            return Aligned(0, 0, 0, "", b"")
        n_a, n_b, n_groups, groups, links = zip(*parts, strict=True)
        return Aligned(sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(links))


@cache
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _vocabulary(path: str | None, name: str) -> bytes:
    """A vocabulary file of a few megabytes, read on the driver; Spark ships it with the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def align_documents(
    documents: DataFrame, byte_level_path: str | None = None, piece_path: str | None = None, chunk_links: int = 2_000_000
) -> DataFrame:
    """Aligns every text's tokens and rates their links by the number of documents that hold the same pair linked.

    Returns per row of ``documents``: doc_id, n_a, n_b, n_groups, n_links,
    n_best (links whose pair no other pair of the same A token exceeds),
    count_sum (the pairs' document counts, added up over the links) and
    groups_sha256 (of the groups as token ids). A text that is null, empty or
    changed by a vocabulary has zeros and an empty digest. Repeated rows count
    as documents of their own, and columns other than doc_id and text play no part.

    Documents are dealt into chunks of about ``chunk_links`` different links.
    A chunk fetches the counts of its own pairs only, so neither the table of
    pairs nor the links of a common pair ever meet in one task.
    """
    files = _vocabulary(byte_level_path, "byte_bpe_50k.json"), _vocabulary(piece_path, "piece_bpe_32k.model")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    counted = f"doc_id {id_type}, n_a long, n_b long, n_groups long"

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, chunk, held, rows = _aligner(*files), TaskContext.get().partitionId() << 33, 0, []
        names = ["chunk", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"]
        for batch in batches:
            waiting = 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = aligner.align(text)
                pairs, times = np.unique(np.frombuffer(found.links, np.int64), return_counts=True)
                digest = sha256(found.groups.encode()).hexdigest() if found.groups else ""
                rows.append((chunk, doc_id, *found[:3], digest, pairs, times.astype(np.int32)))
                held, waiting = held + len(pairs), waiting + len(pairs)
                if held >= chunk_links:
                    chunk, held = chunk + 1, 0
                if waiting >= chunk_links // 4:
                    yield pd.DataFrame(rows, columns=names)
                    rows, waiting = [], 0
            yield pd.DataFrame(rows, columns=names)
            rows = []

    fields = f"chunk long, {counted}, groups_sha256 string, pairs array<long>, times array<int>"
    aligned = materialize(documents.select("doc_id", "text").mapInPandas(align, fields))
    own = aligned.select("chunk", F.explode("pairs").alias("pair")).groupBy("chunk", "pair").agg(F.count("*").alias("docs"))
    totals = own.groupBy("pair").agg(F.sum("docs").alias("docs")).withColumn("a", F.shiftright("pair", ID_BITS))
    most = totals.groupBy("a").agg(F.max("docs").alias("most"))
    rated = totals.join(most, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))
    known = own.select(F.col("chunk").alias("asked_by"), "pair").join(rated, "pair")

    def rate(docs: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("pair")
        codes, counts, best = (known[c].to_numpy() for c in ("pair", "docs", "best"))
        links, bests, sums = [], [], []
        for pairs, times in zip(docs["pairs"], docs["times"], strict=True):
            at = np.searchsorted(codes, pairs)
            links.append(int(times.sum()))
            bests.append(int(times[best[at]].sum()) if len(at) else 0)
            sums.append(int(times.astype(np.int64) @ counts[at]) if len(at) else 0)
        out = docs.assign(n_links=links, n_best=bests, count_sum=sums)
        return out[["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]]

    columns = f"{counted}, n_links long, n_best long, count_sum long, groups_sha256 string"
    return aligned.groupBy("chunk").cogroup(known.groupBy("asked_by")).applyInPandas(rate, columns)

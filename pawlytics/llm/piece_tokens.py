"""Token counts of SentencePiece BPE models, by heap and linked list.

A text is first cut where no vocabulary piece can span (before a run of spaces
and around line feeds), which leaves every merge inside one fragment. In a
fragment each character starts as a symbol of a doubly linked list, and a heap
holds the adjacent pairs that form a piece. The best-ranked pair, leftmost on
ties, is popped and merged until no pair is left. The count is the number of
initial symbols minus the merges; a character outside the vocabulary stands
for one symbol per UTF-8 byte. No token identifiers are made.
"""

from __future__ import annotations

import os
import re
from functools import cache
from heapq import heapify, heappop, heappush

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawlytics.llm.memo import Memo

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"  # stands for a space in the vocabulary


class PieceCounter:
    """Counts the tokens that a SentencePiece BPE model with byte fallback gives a text."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        if library.normalize(" A  é ") != f"{SPACE}{SPACE}A{SPACE}{SPACE}é{SPACE}":
            raise ValueError("only models that leave the text as it is, with a space put before it, are supported")
        ids = [
            i
            for i in range(library.get_piece_size())
            if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))
        ]
        self.ranks = {library.id_to_piece(i): -library.get_score(i) for i in ids}
        self.fragments = re.compile(self._fragment_pattern()).findall
        self.memo = Memo(self.merge_count)

    def _fragment_pattern(self) -> str:
        """A pattern whose matches cover any text and never cut through a vocabulary piece."""
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ranks):
            return r"(?s).+"
        if any("\n" in piece for piece in self.ranks):
            return f"{SPACE}*[^{SPACE}]+|{SPACE}+"
        return f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n"

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        total = sum(map(self.memo.__getitem__, self.fragments(SPACE + text.replace(" ", SPACE))))
        self.memo.trim()
        return total

    def merge_count(self, fragment: str) -> int:
        ranks, n = self.ranks, len(fragment)
        weight = [1 if c in ranks else len(c.encode()) for c in fragment]
        total = sum(weight)
        length, after, before = [1] * n, list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ranks[pair], i, 2) for i in range(n - 1) if (pair := fragment[i : i + 2]) in ranks]
        heapify(heap)
        while heap:
            _, left, size = heappop(heap)
            right = after[left]
            if not length[left] or right == n or length[left] + length[right] != size:
                continue  # one of its symbols has been merged meanwhile
            total -= weight[left] + weight[right] - 1
            weight[left], length[left], length[right] = 1, size, 0
            following = after[left] = after[right]
            if following < n:
                before[following] = left
                joined = size + length[following]
                if (rank := ranks.get(fragment[left : left + joined])) is not None:
                    heappush(heap, (rank, left, joined))
            if (previous := before[left]) >= 0:
                joined = length[previous] + size
                if (rank := ranks.get(fragment[previous : previous + joined])) is not None:
                    heappush(heap, (rank, previous, joined))
        return total


@cache
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def token_count(text: Column, model_path: str | None = None) -> Column:
    """The number of tokens of ``text`` (long), without begin, end or other added tokens.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names. The driver reads the model, which is about half a
    megabyte, and Spark ships it with the tasks. A null or empty text has 0.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = _counter(model)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)


def count_document_tokens(documents: DataFrame, context: int = 4096, model_path: str | None = None) -> DataFrame:
    """Per row of ``documents``: doc_id, n_bytes (UTF-8), n_tokens and whether these exceed ``context``.

    Rows are independent: repeated rows and null ids come back as they are,
    and columns other than doc_id and text play no part.
    """
    return documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), model_path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > context)

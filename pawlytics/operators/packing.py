"""Several text columns in one, which sorts as they do.

A row with many columns takes several times its text in a shuffle, and sorting
by all of them compares column after column. Packed, the texts travel and
compare as one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "\x00"
MISSING = "\U0010ffff\U0010ffff"
#: Characters with a meaning of their own, and what stands for them in a packed text: \x01 is in each. The order stays the same.
STAND_INS = {"\x01": "\x01\x02", "\x00": "\x01\x01", "\U0010ffff": "\U0010ffff\x01"}


def pack(columns: Sequence[str]) -> Column:
    """One text that orders rows by ``columns``, one after another, in code-point order with NULL last."""

    def with_stand_ins(text: Column) -> Column:
        for own, stand_in in STAND_INS.items():
            text = F.replace(text, F.lit(own), F.lit(stand_in))
        return text

    joined = lambda change: F.concat_ws(END, *[F.coalesce(change(F.col(c)), F.lit(MISSING)) for c in columns])
    held = F.concat_ws("", *columns)
    special = reduce(Column.__or__, [F.contains(held, F.lit(own)) for own in STAND_INS])
    return F.when(special, joined(with_stand_ins)).otherwise(joined(lambda text: text))


def unpack(df: DataFrame, packed: str, columns: Sequence[str]) -> DataFrame:
    """``df`` with the column ``packed`` replaced by the ``columns`` that ``pack`` put in it.

    The texts are restored as an array, which keeps the code that Spark generates
    for a row short: beyond 8,000 bytes the JVM would interpret it, not compile it.
    """

    def own_text(text: Column) -> Column:
        for own, stand_in in reversed(STAND_INS.items()):
            text = F.replace(text, F.lit(stand_in), F.lit(own))
        return text

    def texts(change: Callable[[Column], Column]) -> Column:
        return F.transform(F.split(packed, END), lambda text: F.when(text != MISSING, change(text)))

    others = [c for c in df.columns if c != packed]
    held = F.when(F.contains(packed, F.lit("\x01")), texts(own_text)).otherwise(texts(lambda text: text))
    return df.select(*others, held.alias("_texts")).select(*others, *[F.col("_texts")[i].alias(c) for i, c in enumerate(columns)])

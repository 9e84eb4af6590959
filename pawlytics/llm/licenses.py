"""Finds license notices in texts by diagonal voting.

Every pair of neighbouring words in a text is hashed and joined to the places
where known notices hold the same pair. Pairs that belong to one passage agree
on the difference between their place in the text and in the notice, its
diagonal. Votes are counted per diagonal; neighbouring diagonals are merged, as
a missing or added word shifts the rest by one; and a span counts if few words
of its notice are missing, added or changed. All of it is DataFrame expressions.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Short names of licenses: label, then phrases that must stand word for word.
PHRASES = {"mit": ["mit license"], "apache": ["apache license"], "gpl": ["general public license"]}
#: Notices of which a few words may be missing, added or changed. Words joined by "_" must stand side by side, as they tell licenses apart.
NOTICES = {
    "mit": [
        "released under the_mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of_this software",
    ],
    "apache": ["licensed under the_apache license version 2 0", "licensed under the_apache_2 0 license"],
    "gpl": ["licensed under the gnu_general_public license version 3"],
    "lgpl": ["gnu lesser_general_public license", "gnu library_general_public license"],
    "mpl": ["mozilla_public_license", "mozilla_public license version 2 0"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted"],
    "cc-by": ["cc_by_4_0", "creative commons attribution_4_0"],
    "cc-by-nc": [
        "cc_by_nc_4_0",
        "creative commons attribution_noncommercial_4_0",
        "creative commons attribution_non_commercial_4_0",
    ],
    "cc-by-sa": [
        "cc_by_sa_4_0",
        "creative commons attribution_sharealike_4_0",
        "creative commons attribution_share_alike_4_0",
    ],
}
SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_words(text: Column) -> Column:
    """The text's words in lower case (A to Z only); an empty one may stand before and after them."""
    return F.split(F.translate(text, CAPITALS, CAPITALS.lower()), SEPARATORS)


def _edges(words: Column) -> tuple[Column, Column]:
    """How many empty words stand before the words, and at either end together."""
    first = (words[0] == "").cast("int")
    return first, F.when(F.size(words) == 1, first).otherwise(first + (F.element_at(words, -1) == "").cast("int"))


def _pair_hashes(words: Column) -> Column:
    return F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1)))


def _changes(found: Column, pairs: Column) -> Column:
    """How many words of a notice are missing, added or changed, from the sorted places of its ``pairs`` that were found.

    Between two places, a changed word costs two pairs and an added one costs one; at either end, each lost pair is a word.
    """
    lost = F.zip_with(found, F.slice(found, 2, F.size(found)), lambda a, b: F.coalesce(b - a - 1, F.lit(0)))
    inside = F.aggregate(lost, F.lit(0), lambda n, gap: n + F.when(gap > 1, gap - 1).otherwise(gap))
    return found[0] + inside + pairs - 1 - F.element_at(found, -1)


def scan(
    documents: DataFrame,
    phrases: Mapping[str, Sequence[str]] = PHRASES,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    words_per_change: int = 5,
    most_shift: int = 2,
) -> DataFrame:
    """License labels for every row of ``documents`` (doc_id, text).

    Returns doc_id, n_words, n_base (places where a phrase stands word for
    word), first_word and last_word (their smallest and largest start, counted
    in words from 0; null without any), base_labels, labels (also of notices of
    which at most one in ``words_per_change`` words is missing, added or changed)
    and score (the largest share of unchanged words in a phrase or notice found, else 0).

    A null text counts as empty. Repeated rows each get the same result. The
    notices are a fixed list of the library or the caller, so their word pairs
    are broadcast; each phrase or notice needs two words at least.
    """
    spark = documents.sparkSession
    known = []
    for exact, group in ((True, phrases), (False, notices)):
        for label, text in ((label, text) for label, of in group.items() for text in of):
            parts = re.split("([ _])", text)
            known.append((len(known), label, parts[::2], exact, [at for at, joint in enumerate(parts[1::2]) if joint == "_"]))
    known = spark.createDataFrame(known, "notice int, label string, words array<string>, exact boolean, firm array<int>")
    known = known.withColumn("pairs", F.size("words") - 1)
    firm = F.broadcast(known.select("notice", "firm"))
    places = known.select("notice", "label", "exact", "pairs", F.posexplode(_pair_hashes(F.col("words"))).alias("at", "pair"))
    places = F.broadcast(places.where("at < pairs"))

    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    worded = rows.select("doc_id", "row", split_words(F.coalesce("text", F.lit(""))).alias("words"))
    before, empty = _edges(F.col("words"))
    counted = worded.select("doc_id", "row", (F.size("words") - empty).cast("long").alias("n_words"))
    pairs = worded.select("doc_id", "row", before.alias("before"), F.posexplode(_pair_hashes(F.col("words"))).alias("word", "pair"))
    votes = pairs.join(places, "pair").withColumn("diagonal", F.col("word") - F.col("before") - F.col("at"))
    passage = ["doc_id", "row", "notice", "label", "exact", "pairs"]
    lines = votes.groupBy(*passage, "diagonal").agg(F.collect_set("at").alias("found"))
    along = Window.partitionBy("doc_id", "row", "notice").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -1 << 30).over(along) > most_shift)
    spans = lines.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(along))
    spans = spans.groupBy(*passage, "span").agg(
        F.min("diagonal").cast("long").alias("start"), F.array_distinct(F.flatten(F.collect_list("found"))).alias("found")
    )
    spans = spans.withColumn("changes", _changes(F.array_sort("found"), F.col("pairs"))).join(firm, "notice")
    most = F.when(F.col("exact"), 0).otherwise(F.floor((F.col("pairs") + 1) / words_per_change))
    spans = spans.where((F.col("changes") <= most) & (F.size(F.array_except("firm", "found")) == 0))
    spans = spans.withColumn("share", 1 - F.col("changes") / (F.col("pairs") + 1))
    base = lambda value: F.when(F.col("exact"), value)
    joined = lambda labels: F.concat_ws(",", F.array_sort(F.collect_set(labels)))
    found = spans.groupBy(F.col("doc_id").alias("of"), F.col("row").alias("of_row")).agg(
        F.count(base(F.lit(1))).alias("n_base"),
        F.min(base(F.col("start"))).alias("first_word"),
        F.max(base(F.col("start"))).alias("last_word"),
        joined(base(F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"),
        F.max("share").alias("score"),
    )
    same = (F.col("row") == F.col("of_row")) & F.col("doc_id").eqNullSafe(F.col("of"))
    return counted.join(found, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )

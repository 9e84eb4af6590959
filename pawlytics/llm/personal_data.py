"""Finds personal data: by its form, and by the words that come before it.

Emails, IP addresses, card and phone numbers of valid form are the seeds, and
so are keys and access tokens written as quoted hexadecimal strings. The one or
two words before a seed are lexical patterns, such as ``contact:`` or
``password =``. Patterns and the values that follow them form a graph, which is
scored in rounds: a pattern is as good as the share of its followers that are
known personal data, and a value is as likely personal data as the best pattern
before it. Patterns of high confidence then uncover identifiers whose form
gives nothing away. All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawlytics.operators.lineage import materialize

LOCAL = "A-Za-z0-9._%+-"
BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9]|)"
#: By kind: the form of a match. Possessive repeats and looking back keep the search linear in the text.
FORMS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(FORMS)
SECRET = "secret"
FORMS[SECRET] = r'(?<=")[0-9a-f]{32,}+(?=")'
#: What a text must hold for its search to be worth it.
SIGNS = {"email": "@", "ip": ".", "phone": "+", SECRET: '"'}
#: The end of a text, read backwards: opening marks of the value that follows, then up to two words.
BEFORE = r"\A[\"'(<\[]*+\s++(\S++(?:\s++\S++)?)"
#: A word with a digit or an @: what an identifier may look like.
TOKEN = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
SPAN = "array<struct<kind:string,start:int,end:int,value:string,context:string>>"


@dataclass(frozen=True)
class Confidence:
    """A pattern needs ``support`` different known values and a ``share`` of known followers; ``rounds`` of scoring."""

    support: int = 3
    share: float = 0.8
    rounds: int = 3


def _luhn(digits: Column) -> Column:
    turned = F.reverse(digits)
    doubled = lambda i: F.substring(turned, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda sum_, i: sum_ + doubled(i) - F.when(doubled(i) > 9, 9).otherwise(0)
    )
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"\A{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}\z")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == SECRET:
        return value.rlike("[0-9]") & value.rlike("[a-f]")
    return F.lit(True)


def _matches(kind: str) -> Column:
    """The spans of ``_searched``: place in code points, value, and up to two words before it in lower case."""
    between, found = F.col(f"{kind}_between"), F.col(f"{kind}_found")
    context = lambda gap: F.lower(F.regexp_replace(F.reverse(F.regexp_extract(F.reverse(gap), BEFORE, 1)), r"\s+", " "))
    walked = F.aggregate(
        F.arrays_zip(F.slice(between, F.lit(1), F.size(found)).alias("gap"), found.alias("value")),
        F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans")),
        lambda done, m: F.struct(
            (done["at"] + F.length(m["gap"]) + F.length(m["value"])).alias("at"),
            F.concat(
                done["spans"],
                F.array(
                    F.struct(
                        F.lit(kind).alias("kind"),
                        (done["at"] + F.length(m["gap"])).alias("start"),
                        (done["at"] + F.length(m["gap"]) + F.length(m["value"])).alias("end"),
                        m["value"].alias("value"),
                        context(m["gap"]).alias("context"),
                    )
                ),
            ).cast(SPAN).alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return F.when(F.size(found) > 0, walked).otherwise(F.array().cast(SPAN))


def _of_kind(spans: Column | str, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def _searched(texts: DataFrame) -> DataFrame:
    """Adds, for each form, its matches in ``text`` and the parts of the text between them."""
    columns = {}
    for kind, form in [*FORMS.items(), ("token", TOKEN)]:
        some = F.contains("text", F.lit(SIGNS[kind])) if kind in SIGNS else F.lit(True)
        columns[f"{kind}_found"] = F.when(some, F.regexp_extract_all("text", F.lit(form), F.lit(0))).otherwise(F.array())
        columns[f"{kind}_between"] = F.when(some, F.split("text", form, -1)).otherwise(F.array())
    return texts.withColumns(columns)


def _seeds(kind: str) -> Column:
    return F.filter(_matches(kind), lambda s: _valid(kind, s["value"]))


def _patterns(context: str) -> Column:
    """The patterns that a value's ``context`` matches: its last word and both its words, if they hold a letter."""
    return F.explode(F.filter(F.array_distinct(F.array(F.substring_index(context, " ", -1), F.col(context))), lambda p: p.rlike(r"\p{L}")))


def _good_patterns(rows: DataFrame, documents: DataFrame, confidence: Confidence) -> DataFrame:
    """The one or two words (pattern) that announce personal data of a kind."""
    known = rows.select(F.explode("base").alias("s")).select("s.kind", "s.context", "s.value")
    known = known.select("kind", _patterns("context").alias("pattern"), "value")
    known = known.groupBy("pattern", "kind", "value").agg(F.count("*").alias("times"))
    tokens = rows.select(F.explode("tokens").alias("t")).select("t.context", "t.value")
    tokens = tokens.select(_patterns("context").alias("pattern"), "value")
    tokens = materialize(tokens.groupBy("pattern", "value").agg(F.count("*").alias("times")))
    # No score can exceed the share of tokens among all followers, so words that mostly precede plain words can go.
    often = tokens.groupBy("pattern").agg(F.sum("times").alias("tokens")).where(F.col("tokens") >= confidence.support)
    text = F.regexp_replace(F.lower("text"), r"\s+", " ")
    words = documents.select(text.alias("text"))
    pairs = F.regexp_extract_all("text", F.lit(r"(?<!\S)(?=(\S++ \S++))"), F.lit(1))
    words = words.select(F.explode(F.concat(F.split("text", " "), pairs)).alias("pattern"))
    followers = words.join(materialize(often), "pattern").groupBy("pattern", "tokens").agg(F.count("*").alias("followers"))
    leading = materialize(followers.where(F.col("tokens") >= confidence.share * F.col("followers")).select("pattern", "followers"))
    known = materialize(known.join(leading, "pattern"))
    tokens = materialize(tokens.join(leading, "pattern"))

    announced = ["pattern", "kind"]
    scored = known.groupBy(*announced, "followers").agg(F.sum("times").alias("sure"), F.count("*").alias("support"))
    scores = scored.select(*announced, (F.col("sure") / F.col("followers")).alias("score"), "support")
    for _ in range(confidence.rounds - 1):
        good = scores.where((F.col("score") >= confidence.share) & (F.col("support") >= confidence.support))
        values = tokens.join(good, "pattern").groupBy("value", "kind").agg(F.max("score").alias("likely"))
        values = values.join(known.select("value", "kind").distinct(), ["value", "kind"], "left_anti")
        gained = tokens.join(values, "value").groupBy(*announced).agg(
            (F.sum(F.col("times") * F.col("likely")) / F.first("followers")).alias("gain"), F.count("*").alias("more")
        )
        base = scored.select(*announced, (F.col("sure") / F.col("followers")).alias("score"), "support")
        scores = base.join(gained, announced, "full").select(
            *announced,
            F.least(F.lit(1.0), F.coalesce("score", F.lit(0.0)) + F.coalesce("gain", F.lit(0.0))).alias("score"),
            (F.coalesce("support", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("support"),
        )
    good = scores.where((F.col("score") >= confidence.share) & (F.col("support") >= confidence.support))
    return good.groupBy("pattern").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))


def find(documents: DataFrame, confidence: Confidence | None = None) -> DataFrame:
    """Per row of ``documents``: doc_id, row (a hash of id and text), base and spans.

    ``base`` holds the seeds and ``spans`` also what patterns uncovered, each
    with kind, start and end in code points (end exclusive), value and up to two
    words before it. Uncovered spans never overlap a seed. A null text counts as
    empty, and repeated rows each get the same spans.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", text.alias("text"))
    seeds = F.concat(*[_seeds(kind) for kind in FORMS])
    row = F.xxhash64("doc_id", "text")
    rows = materialize(_searched(rows).select("doc_id", row.alias("row"), seeds.alias("base"), _matches("token").alias("tokens")))
    good = _good_patterns(rows, documents, confidence or Confidence())
    tokens = rows.select("doc_id", "row", F.explode("tokens").alias("t")).select("doc_id", "row", "t.*").drop("kind")
    tokens = tokens.withColumn("start", F.col("start") + F.length(F.regexp_extract("value", r"\A[\"'(<\[]*", 0)))
    tokens = tokens.withColumn("value", F.regexp_replace("value", r"\A[\"'(<\[]+|[\"'.,;:!?)>\]]+\z", ""))
    tokens = tokens.withColumn("end", F.col("start") + F.length("value")).where("value != ''")
    span = F.struct("kind", "start", "end", "value", "context")
    tokens = tokens.select("*", _patterns("context").alias("pattern")).join(good, "pattern")
    longest = F.max_by("kind", F.struct(F.length("pattern"), "kind")).alias("kind")
    found = tokens.groupBy("doc_id", "row", "start", "end", "value", "context").agg(longest)
    found = found.groupBy(F.col("doc_id").alias("of"), F.col("row").alias("of_row"))
    found = found.agg(F.array_sort(F.collect_set(span)).alias("more"))
    same = (F.col("row") == F.col("of_row")) & F.col("doc_id").eqNullSafe(F.col("of"))
    new = F.filter("more", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    every = F.concat("base", F.coalesce(new, F.array().cast(SPAN)))
    return rows.join(found, same, "left").select("doc_id", "row", "base", every.alias("spans"))


def digest(found: DataFrame) -> DataFrame:
    """Counts and places of the spans of ``find``, as kind:start:end by kind, then start, joined by commas."""

    def joined(spans: str, kinds: Iterable[str]) -> Column:
        told = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        by_start = lambda a, b: F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(0)
        return F.concat_ws(",", F.transform(F.concat(*[F.array_sort(_of_kind(spans, k), by_start) for k in kinds]), told))

    counts = [F.size(_of_kind("base", k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("base", KINDS), 256).alias("base_sha256"), joined("spans", FORMS).alias("spans"))


def redact(documents: DataFrame, confidence: Confidence | None = None) -> DataFrame:
    """``documents`` with every span of personal data in ``text`` replaced by its kind, such as ``<EMAIL>``.

    Spans that overlap become one mark, that of the first. All other columns
    and texts stay as they are.
    """
    found = find(documents, confidence).where(F.size("spans") > 0).dropDuplicates(["doc_id", "row"])
    found = found.select(F.col("doc_id").alias("of"), F.col("row").alias("of_row"), F.col("spans").alias("of_spans"))
    earlier = lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"])
    mark = lambda s: F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">"))
    gap = lambda done, s: F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"])
    clean = F.aggregate(
        F.array_sort("of_spans", earlier),
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda done, s: F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(s["start"] >= done["at"], F.concat(done["out"], gap(done, s), mark(s))).otherwise(done["out"]).alias("out"),
        ),
        lambda done: F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))),
    )
    row = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    same = (row == F.col("of_row")) & F.col("doc_id").eqNullSafe(F.col("of"))
    text = F.when(F.col("of_spans").isNull(), F.col("text")).otherwise(clean).alias("text")
    return documents.join(found, same, "left").select([text if c == "text" else documents[c] for c in documents.columns])

"""CSV export files stored as a table of lines, parsed into raw sale records.

The input has one row per text line: ``file_name``, ``line_no`` (from 1) and
``line`` (without its line feed). Joining a file's lines in order with line
feeds gives the file. Line 1 is a header with the 50 column names; a quoted
field may hold commas, doubled quotes and line feeds, so one record can span
several lines.

Record boundaries follow from quote parity: a line starts a new record when
the lines before it in the file hold an even number of ``"`` characters. Both
the parity and the record numbering are running sums per file, computed with
``pawlytics.operators.prefix.running_sum`` so that a very large file is still
processed by many tasks. The lines of one record are then gathered (a record
is a few lines) and parsed by Spark's CSV parser (``from_csv``).

Two loaders share this: source A binds fields by position, turns an unquoted
empty field into NULL and keeps ``""`` as ``''``; source B binds fields by the
header's names and turns every empty field into ``''`` and an empty id into 0.
A record with the wrong number of fields, or a non-integer id, fails the load.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawlytics.functions.parsing import INT_PATTERN
from pawlytics.operators.prefix import running_sum
from pawlytics.schema import RAW_COLUMNS

log = logging.getLogger(__name__)

# Stands for "unquoted empty field" while parsing; never occurs in real text.
_UNQUOTED_EMPTY = "\u0000\u0001unquoted-empty\u0001\u0000"
_FIELDS = [f"f{i}" for i in range(len(RAW_COLUMNS))]
_FIELD_SCHEMA = ", ".join(f"{f} string" for f in _FIELDS)
_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": _UNQUOTED_EMPTY,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def select_files(lines: DataFrame, file_names: Iterable[str] | None, missing_ok: bool) -> DataFrame:
    """Keeps the lines of the listed files; a listed file without lines is skipped or fails."""
    if file_names is None:
        return lines
    wanted = sorted(set(file_names))
    present = {
        r["file_name"]
        for r in lines.where(F.col("file_name").isin(wanted)).select("file_name").distinct().collect()
    }
    missing = [n for n in wanted if n not in present]
    if missing and not missing_ok:
        raise FileNotFoundError(f"CSV files not found: {missing}")
    for name in missing:
        log.warning("CSV file %s does not exist; skipped", name)
    return lines.where(F.col("file_name").isin(wanted))


def csv_records(lines: DataFrame) -> DataFrame:
    """Groups lines into CSV records: (file_name, record_no, text, crlf).

    ``record_no`` 1 is the header. ``crlf`` tells whether the file ends its
    records with ``\\r\\n`` (seen on the header line); the ``\\r`` is removed
    from the record text of such files. An unclosed quote would swallow all
    records after it, so a file with an odd number of quotes is an error.
    """
    lines = lines.select("file_name", "line_no", "line").dropDuplicates(["file_name", "line_no"])
    counted = lines.withColumn("_q", F.regexp_count(F.col("line"), F.lit('"')) % 2)
    odd = counted.groupBy("file_name").agg((F.sum("_q") % 2).alias("_odd")).where("_odd = 1")
    if unclosed := [r["file_name"] for r in odd.select("file_name").limit(10).collect()]:
        raise ValueError(f"CSV files with an unclosed quote, among them: {unclosed}")
    counted = running_sum(counted, ["file_name"], "line_no", "_q", "_q_through")
    starts = counted.withColumn("_start", F.when((F.col("_q_through") - F.col("_q")) % 2 == 0, 1).otherwise(0))
    numbered = running_sum(starts, ["file_name"], "line_no", "_start", "record_no")
    records = numbered.groupBy("file_name", "record_no").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_parts")
    )
    text = F.array_join(F.transform("_parts", lambda p: p["line"]), "\n")
    records = records.select("file_name", "record_no", text.alias("text"))
    crlf = records.where(F.col("record_no") == 1).select(
        "file_name", F.col("text").endswith("\r").alias("crlf")
    )
    joined = records.join(crlf, "file_name", "left")
    clean = F.when(F.col("crlf"), F.regexp_replace("text", "\r$", "")).otherwise(F.col("text"))
    return joined.select("file_name", "record_no", clean.alias("text"), F.coalesce("crlf", F.lit(False)).alias("crlf"))


def _fields(text: str = "text") -> F.Column:
    return F.from_csv(F.col(text), _FIELD_SCHEMA, _CSV_OPTIONS)


def _int_or_fail(c: F.Column, what: str) -> F.Column:
    return F.when(c.rlike(INT_PATTERN), F.trim(c).try_cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} is not an integer: "), c))
    )


def parse_source_a(lines: DataFrame, with_file: bool = False) -> DataFrame:
    """Raw source-A rows: fields by position, unquoted empty is NULL, ``""`` is ``''``.

    ``with_file`` puts each record's file_name first.
    """
    recs = csv_records(lines).where(F.col("record_no") > 1)
    parsed = recs.select("file_name", _fields().alias("r"))
    cols = [F.col("file_name")] if with_file else []
    for i, name in enumerate(RAW_COLUMNS):
        v = F.col(f"r.f{i}")
        if name == "id":
            v = F.when(v.isNull(), F.lit(None).cast("int")).otherwise(_int_or_fail(v, "id"))
        cols.append(v.alias(name))
    return parsed.select(*cols)


def parse_source_b(lines: DataFrame) -> DataFrame:
    """Raw source-B rows: fields by header name, every empty field ``''``, empty id 0."""
    recs = csv_records(lines)
    header = (
        recs.where(F.col("record_no") == 1)
        .select("file_name", _fields().alias("h"))
        .select("file_name", F.array(*[F.col(f"h.{f}") for f in _FIELDS]).alias("_names"))
    )
    body = recs.where(F.col("record_no") > 1).select("file_name", _fields().alias("r"))
    body = body.select("file_name", F.array(*[F.col(f"r.{f}") for f in _FIELDS]).alias("_values"))
    joined = body.join(header, "file_name")
    cols = []
    for name in RAW_COLUMNS:
        pos = F.array_position(F.col("_names"), F.lit(name))
        raw = F.coalesce(F.element_at(F.col("_values"), pos.cast("int")), F.lit(""))
        v = F.when(pos > 0, raw).otherwise(F.raise_error(F.lit(f"header lacks column {name}")))
        if name == "id":
            v = F.when(v == "", F.lit(0)).otherwise(_int_or_fail(v, "id"))
        cols.append(v.alias(name))
    return joined.select(*cols)

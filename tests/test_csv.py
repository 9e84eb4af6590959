"""CSV loading: line table and files, against a brute-force parse with Python's csv module."""

from __future__ import annotations

import csv
import io
import os

import pandas as pd
import pytest

from pawlytics.schema import RAW_COLUMNS
from pawlytics.sources import csv_files
from pawlytics.sources.csv_lines import parse_source_a, parse_source_b


def brute_force(lines: pd.DataFrame):
    """Expected source-A and source-B rows: Python's csv reader tells unquoted empty (None) from ''."""
    a, b = [], []
    lines = lines.drop_duplicates(["file_name", "line_no"]).sort_values(["file_name", "line_no"])
    for _, g in lines.groupby("file_name"):
        crlf = g["line"].iloc[0].endswith("\r")
        records = list(csv.reader(io.StringIO("\n".join(g["line"]), newline=""), quoting=csv.QUOTE_NOTNULL))
        header = [h.rstrip("\r") if crlf else h for h in records[0]]
        for r in records[1:]:
            if crlf and r[-1] is not None and r[-1].endswith("\r"):
                r[-1] = r[-1][:-1]
            assert len(r) == 50
            ra = list(r)
            ra[0] = None if ra[0] is None else int(ra[0])
            a.append(tuple(ra))
            named = dict(zip(header, r))
            rb = ["" if named[c] is None else named[c] for c in RAW_COLUMNS]
            rb[0] = 0 if rb[0] == "" else int(rb[0])
            b.append(tuple(rb))
    return a, b


def as_set(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_line_table_matches_brute_force(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    path = os.path.join(folder, "sale_files.parquet")
    exp_a, exp_b = brute_force(pd.read_parquet(path))
    lines = spark.read.parquet(path)
    assert as_set(parse_source_a(lines).collect()) == as_set(exp_a)
    assert as_set(parse_source_b(lines).collect()) == as_set(exp_b)


def header() -> str:
    return ",".join(RAW_COLUMNS)


def record(first: str, desc: str, last: str = "x") -> str:
    fields = [first] + ["v"] * 48 + [last]
    fields[RAW_COLUMNS.index("product_description")] = desc
    return ",".join(fields)


# Made-up export files: quoted commas, doubled quotes, a line feed inside a field,
# an unquoted and a quoted empty field, and a file with CRLF record endings.
MADE_UP = {
    "pet_sales (1).csv": [header(), record("1", '"a, b"'), record("2", '"say ""hi"""'),
                          record("3", '"two\nlines"'), record("", "", '""')],
    "pet_sales (2).csv": [header() + "\r", record("7", "plain") + "\r", record("8", '"x\ny"', "") + "\r"],
}


def made_up_lines(spark):
    rows = []
    for name, records in MADE_UP.items():
        text = "\n".join(records)
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((name, i, line))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_made_up_records(spark):
    a = {r["id"]: r for r in parse_source_a(made_up_lines(spark)).collect()}
    assert sorted(a, key=lambda x: (x is None, x or 0)) == [1, 2, 3, 7, 8, None]
    assert a[1]["product_description"] == "a, b"
    assert a[2]["product_description"] == 'say "hi"'
    assert a[3]["product_description"] == "two\nlines"
    assert a[None]["product_description"] is None and a[None]["supplier_country"] == ""
    assert a[7]["supplier_country"] == "x" and a[8]["product_description"] == "x\ny"
    assert a[8]["supplier_country"] is None
    b = {r["id"]: r for r in parse_source_b(made_up_lines(spark)).collect()}
    assert b[0]["product_description"] == "" and b[0]["supplier_country"] == ""
    assert b[8]["supplier_country"] == ""


def test_wrong_field_count_fails(spark):
    bad = spark.createDataFrame(
        [("f.csv", 1, header()), ("f.csv", 2, "1,too,few")], "file_name string, line_no bigint, line string"
    )
    with pytest.raises(Exception):
        parse_source_a(bad).collect()


def test_unclosed_quote_fails(spark):
    # Made-up file whose second record opens a quote and never closes it.
    rows = enumerate([header(), record("1", '"open'), record("2", "next")], start=1)
    lines = spark.createDataFrame([("f.csv", n, line) for n, line in rows], "file_name string, line_no bigint, line string")
    with pytest.raises(ValueError, match="unclosed quote.*f.csv"):
        parse_source_a(lines)


def test_file_loaders_match_line_table(spark, tmp_path):
    paths = []
    for name, records in MADE_UP.items():
        p = tmp_path / name
        p.write_bytes(("\n".join(records) + "\n").encode())
        paths.append(str(p))
    lines = made_up_lines(spark)
    a = csv_files.load_source_a(spark, paths + [str(tmp_path / "missing.csv")])
    assert as_set(a.collect()) == as_set(parse_source_a(lines).collect())
    b = csv_files.load_source_b(spark, paths)
    assert as_set(b.collect()) == as_set(parse_source_b(lines).collect())
    with pytest.raises(FileNotFoundError):
        csv_files.load_source_b(spark, paths + [str(tmp_path / "missing.csv")])


def test_source_b_file_with_other_header_fails(spark, tmp_path):
    names = list(RAW_COLUMNS)
    names[1], names[2] = names[2], names[1]
    p = tmp_path / "swapped.csv"
    p.write_bytes((",".join(names) + "\n" + record("1", "d") + "\n").encode())
    with pytest.raises(Exception):
        csv_files.load_source_b(spark, [str(p)]).collect()

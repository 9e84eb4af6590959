"""The corpus pipeline on made-up documents."""

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(6)
    words = {"en": "the of and to in is that it was for".split(), "de": "der die und das ist nicht ein mit auf von".split()}
    rows = []
    for i in range(400):
        lang = "en" if i % 2 else "de"
        text = " ".join(rng.choice(words[lang]) + rng.choice(["", "", "x", "er", "ing"]) for _ in range(60))
        rows.append((i, text + (" write to jane@example.org" if i == 7 else ""), lang if i % 5 else None, f"s{i % 4}", 1))
    rows += [(500, rows[0][1], "de", "s0", 1), (501, rows[1][1] + " more", "en", "s1", 1), (502, "123 %", None, "s2", 1), (503, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), schema)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = {r.doc_id: r for r in docs.collect()}
    assert kept.keys() == set(range(400)) and all(r.lang in words for r in kept.values())
    assert kept[7].text.endswith("write to <EMAIL>")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.where("not lossless or n_tokens != size(ids)").count() == 0
    shares = {r.source: r.n for r in out.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert shares["s0"] == shares["s3"] > shares["s1"] > shares["s2"]


def test_mix_draws_documents_without_ids(spark):
    rows = [(i, "w " * 10, "a") for i in range(100)] + [(None, "x " * 10, "b")] * 100
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert {r.source: r["count"] for r in mixed.groupBy("source").count().collect()} == {"a": 142, "b": 57}


def test_names_of_other_columns_do_not_matter(spark):
    names = ["_found", "_row", "_copies", "_copy", "of_spans", "row", "node", "other_columns", "size"]
    rows = [(i, f"{w} " * 12 + "mail jane@example.org", "en", "a", *[i] * len(names)) for i, w in enumerate(["one", "two", "three"])]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, "")
        assert {(r.doc_id, *[r[n] for n in names]) for r in docs.collect()} == {(i, *[i] * len(names)) for i in range(3)}, name


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

"""Language identification: held-out accuracy, and texts without language."""

from pyspark.sql import functions as F

from pawlytics.llm.language import LanguageModel, PairwiseMachines, draw_examples, identify, identify_documents, train


def test_held_out_accuracy(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    found = identify_documents(docs).join(docs.select("doc_id", "lang", F.length("text").alias("n")), "doc_id")
    rows = found.collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.n > 40]
    assert len(held) > 150 and sum(r.lang_pred == r.lang for r in held) / len(held) > 0.98


def test_odd_rows_and_single_languages(spark):
    made = [("the cat and the dog " * 5, "en"), ("der Hund und die Katze " * 5, "de"), ("жёлтый дом и сад " * 5, "ru"), (None, "en"), ("x", None)]
    rows = spark.createDataFrame([(i, *r) for i, r in enumerate(made * 4)], "doc_id long, text string, lang string")
    model = train(rows)
    texts = [None, "", "12 %%%", "The dog and the cat", "die Katze und der Hund", "сад и дом", "a" * 300_000]
    odd = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    found = [r.p for r in odd.orderBy("doc_id").select(identify(model, F.col("text")).alias("p")).collect()]
    assert [p.lang_pred for p in found[:6]] == ["und", "und", "und", "en", "de", "ru"]
    assert found[0].score == 0 and found[6].lang_pred in ("en", "de", "ru")
    assert train(rows.where("lang = 'en'")).predict("any text") == ("en", 1.0)
    assert {r.lang_pred for r in identify_documents(rows.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}
    assert identify_documents(rows.limit(0)).count() == 0


def test_every_language_has_examples_and_copies_count_once(spark):
    copies = [(f"{word} {word}", f"l{word}") for word in "abcdefgh" for _ in range(500)]
    rows = spark.createDataFrame(copies + [(f"text {i}", "many") for i in range(3000)], "text string, lang string")
    drawn = {lang: [r.text for r in draw_examples(rows, 100).where(F.col("lang") == lang).collect()] for lang in ("la", "lh", "many")}
    assert drawn["la"] == ["a a"] and drawn["lh"] == ["h h"]
    assert 50 < len(drawn["many"]) == len(set(drawn["many"])) < 150
    assert draw_examples(rows, 100).select("lang").distinct().count() == 9


def test_a_language_of_many_copies_is_learned(spark):
    english = [(f"the cat and the dog number {i} of the house", "en") for i in range(50)]
    rows = spark.createDataFrame(english + [("der Hund und die Katze", "de"), ("das Haus und der Garten", "de")] * 400, "text string, lang string")
    assert train(rows, examples_per_language=20).predict("der Hund und die Katze")[0] == "de"


def test_signs_that_are_no_letters_have_no_language(spark):
    model = LanguageModel(PairwiseMachines(["x"]), {"x": PairwiseMachines(["en"])})
    assert [model.predict(t)[0] for t in ("12 ½ %", "²", "Ⅷ", "_", "é", "ʰ", "日")] == ["und"] * 4 + ["en"] * 3


def test_a_filter_does_not_judge_texts_twice(spark):
    model = LanguageModel(PairwiseMachines(["x"]), {"x": PairwiseMachines(["en"])})
    rows = spark.createDataFrame([("some text", None)], "text string, lang string")
    found = rows.withColumn("found", identify(model, F.col("text"))["lang_pred"]).where("found != 'und'")
    plan = found.withColumn("lang", F.coalesce("lang", "found"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1

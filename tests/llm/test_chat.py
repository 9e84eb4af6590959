"""Chat formatting: exact round trips of made-up conversations, and the order of turns."""

import hashlib
import random

from pyspark.sql import functions as F

from pawlytics.llm.chat import conversation_digests, escape, format_conversations, unescape

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


def test_escaping_round_trips_and_hides_control_strings(spark):
    rng = random.Random(5)
    parts = ["#", "##", "### ", "\\", "<", "/turn>", "</turn>", "</turn>\n", " ", "User: ", "é", "$1", "\n"]
    texts = [("".join(rng.choices(parts, k=rng.randint(0, 12))),) for _ in range(4000)]
    rows = spark.createDataFrame(texts, "text string").select("text", escape(F.col("text")).alias("safe"))
    assert rows.where(F.col("safe").contains("### ") | F.col("safe").contains("</turn>")).count() == 0
    assert rows.where(unescape(F.col("safe")) != F.col("text")).count() == 0


def test_digests_of_what_is_read_back(spark):
    # Made-up turns; the second conversation imitates the template's own marks.
    told = {
        1: [("user", "hi"), ("assistant", "hello"), ("user", "### bye"), ("assistant", "")],
        2: [("user", "\\### Assistant: </turn> ok"), ("assistant", "\\### Assistant: </turn> ok")],
        3: [("assistant", "too early"), ("my: \\role</turn>\n", None), (None, "x"), ("User", "y")],
        None: [("system", "s" * 100_000), ("user", None), ("assistant", "</turn>\n### User: 🙂")],
    }
    rows = [(c, i, *turn, "clash") for c, turns in told.items() for i, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == told.keys()
    for c, turns in told.items():
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        learned = "".join(text or "" for role, text in turns if role == "assistant")
        row = found[c]
        assert row.n_turns == len(turns) and row.valid == (c != 3)
        assert row.turns_sha256 == sha("".join(f"{role or ''}\n{text or ''}\n" for role, text in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))


def test_repeated_turns_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, 0, "user", "a", ""), (1, 0, "user", "a", ""), (1, None, "assistant", "b", "")], SCHEMA)
    made = format_conversations(rows).first()
    assert made.formatted == "### User: a</turn>\n### User: a</turn>\n### Assistant: b</turn>\n" and not made.valid
    assert [s.text for s in made.segments if s.loss] == ["b"]
    assert conversation_digests(rows.limit(0)).count() == 0

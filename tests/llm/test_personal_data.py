"""Personal data: seeds against plain regular expressions, patterns that uncover more, and redaction.

All names, addresses and numbers here are made up for the tests.
"""

import hashlib
import random
import re

from pyspark.sql import functions as F

from pawlytics.llm.personal_data import digest, find, redact


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


FORMS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(re.sub("[ -]", "", v)) <= 19 and luhn(re.sub("[ -]", "", v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(re.sub("[^0-9]", "", v)) <= 15),
}


def expected(text):
    return [f"{k}:{m.start()}:{m.end()}" for k, (form, valid) in FORMS.items() for m in re.finditer(form, text or "") if valid(m[0])]


def test_seeds_equal_plain_expressions(spark):
    rng = random.Random(4)
    parts = ["a", "jane.doe", "@", "mail", ".", "example.org", "_", " ", "🙂", "é", "-", "+", "(", ")", "255", "256", "0", "10.0.0.1", "1.2.3.04"]
    parts += ["4111 1111 1111 1111", "4111111111111111", "+1 (555) 010-9999", "\n", "x" * 40, "7"]
    texts = [None, "", "a@b.co_x@d.ef", "1" * 6000, "a" * 6000, "a@" + "b." * 20_000, "+" + "(" * 30_000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(2500)]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    found = digest(find(rows)).collect()
    assert len(found) == len(texts)
    for row in found:
        spans = expected(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), texts[row.doc_id]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(sum(s.startswith(k) for s in spans) for k in FORMS)
        assert set(spans) <= set(filter(None, row.spans.split(",")))


def test_patterns_uncover_identifiers_of_unknown_form(spark):
    texts = [f"write to user{i}@mail.example.org or call" for i in range(20)] + [f"Contact: person{i}@example.org now" for i in range(9)]
    texts += ['Contact: "person-77", now', "about 77 things", "the 88 and 4 things"] * 2
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in digest(find(rows)).collect()}
    assert found[29] == found[32] == "email:10:19"
    assert found[30] == found[31] == ""
    clean = {r.doc_id: r.text for r in redact(rows).collect()}
    assert clean[29] == 'Contact: "<EMAIL>", now' and clean[0] == "write to <EMAIL> or call" and clean[30] == texts[30]


def test_patterns_of_two_words_uncover_secrets(spark):
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    texts = [f'said so. token = "{key(i)}" and more' for i in range(20)]
    texts += ["the  Token =\n'made-up-77' and", "room = 77 is free", "x = 4", f"commit {key(1)} is fine", "w" * 300 + " token = k3y", "token" + " " * 200 + "= k3y"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in digest(find(rows)).collect()}
    assert found[0] == "secret:18:58" and found[20] == "secret:14:24"
    assert found[21] == found[22] == found[23] == ""
    assert found[24] == "secret:309:312" and found[25] == "secret:207:210"


def test_redaction_keeps_other_columns_and_repeated_rows(spark):
    text = "🙂 +1 555 010 9999 or 4111 1111 1111 1111 and 10.0.0.1"
    rows = spark.createDataFrame([(1, text, "s"), (1, text, "s"), (None, text, None), (2, None, "t")], "doc_id long, text string, spans string")
    clean = redact(rows)
    assert clean.columns == rows.columns and clean.count() == 4
    assert {r.text for r in clean.collect()} == {None, "🙂 <PHONE> or <CARD> and <IP>"}
    assert digest(find(rows.limit(0))).count() == redact(rows.limit(0)).count() == 0
    assert rows.where(F.col("spans") == "s").count() == 2

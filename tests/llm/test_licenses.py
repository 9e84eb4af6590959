"""License scans against a brute-force search for the phrases."""

import random
import re

from pawlytics.llm.licenses import PHRASES, scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def expected(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    places = [
        (i, label)
        for label, (phrase,) in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_equal_brute_force(spark):
    rng = random.Random(2)
    parts = ["MIT", "license", "Apache", "General", "public", "é", "x9", "K", " ", ", ", "-", "general public"]
    texts = [None, "", " ", "--", "mit license", "MIT License " * 3000, "a" * 50_000]
    texts += [" ".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(400)]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(4, "mit license", "clash"), (None, "mit license", "clash")]
    found = scan(spark.createDataFrame(rows, "doc_id long, text string, label string")).collect()
    assert len(found) == len(rows)
    for row in found:
        text = "mit license" if row.doc_id is None else texts[row.doc_id]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == expected(text), text
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))


def test_notices_survive_small_changes(spark):
    notice = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    texts = [notice, notice.replace("binary", "any binary"), "use of binary forms", "Licensed under CC BY-NC 4.0."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in scan(rows).orderBy("doc_id").collect()] == ["bsd", "bsd", "", "cc-by-nc"]
    assert scan(rows.limit(0)).count() == 0


def test_common_wordings_and_words_that_tell_licenses_apart(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    cases = {
        "subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
        "This work is licensed under a CC BY-NC 4.0 license": "cc-by-nc",
        "available under the CC BY 4.0 license": "cc-by",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 License": "cc-by-sa",
        "licensed under CC BY-NC-ND 4.0": "",
        "the GNU Lesser General Public Licence": "lgpl",
        grant.replace("hereby", "herewith").replace("copy", "version"): "mit",
        grant.replace("this software", "the Font Software"): "",
        "Redistribution and use in source or binary forms, with or without changes, are permitted": "bsd",
        "Redistribution and use in source and binary forms is forbidden": "",
    }
    found = scan(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert {text: r.labels for text, r in zip(cases, found, strict=True)} == cases

"""Alignment of two tokenizers against the public libraries and a brute-force count of overlaps."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pawlytics.llm.token_alignment import Aligner, align_documents, common_cuts

FOLDER = os.environ["TOKENIZER_DIR"]
SIGNS = " \t\n\r\x1c\x85\xa0 　\x00aAzé'sdlvt012.,!<>|▁́世界🙂ⅷ½"
#: Made up for the tests.
TEXTS = [None, "", " ", "hello world, hello", "a▁b", "<s> </s> <|endoftext|>", "世界🙂 don't  stop\n\n now", "unbelievably", "ab" * 20_000, "hello world, hello"]


@pytest.fixture(scope="module")
def libraries():
    byte_level = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    return byte_level, sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")


@pytest.fixture(scope="module")
def aligner():
    with open(f"{FOLDER}/byte_bpe_50k.json", "rb") as a, open(f"{FOLDER}/piece_bpe_32k.model", "rb") as b:
        return Aligner(a.read(), b.read())


def expected(aligner, libraries, text):
    """Token ids of both libraries, groups and overlapping pairs, straight from the definition."""
    if not text:
        return [], [], [], []
    a = libraries[0].encode(" " + text, add_special_tokens=False).ids
    b = libraries[1].encode(text)
    spans = []
    for ids, data in ((a, aligner.bytes_a), (b, aligner.bytes_b)):
        start, own = 0, []
        for i in ids:
            own.append((start, start + len(data[i])))
            start += len(data[i])
        if b"".join(data[i] for i in ids) != f" {text}".encode():
            return [], [], [], []
        spans.append(own)
    cuts = sorted({end for _, end in spans[0]} & {end for _, end in spans[1]})
    groups = [
        tuple([i for i, (_, end) in zip(ids, own, strict=True) if low < end <= high] for ids, own in zip((a, b), spans, strict=True))
        for low, high in zip([0, *cuts], cuts)
    ]
    links = [(i, j) for i, (s, e) in zip(a, spans[0]) for j, (t, f) in zip(b, spans[1]) if s < f and t < e] if len(a) < 500 else None
    return a, b, groups, links


def written(groups):
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from(SIGNS) | st.characters(codec="utf-8"), max_size=60))
def test_texts_equal_the_libraries(aligner, libraries, text):
    a, b, groups, links = expected(aligner, libraries, text)
    found = aligner.align(text)
    assert (found.n_a, found.n_b, found.n_groups, found.groups) == (len(a), len(b), len(groups), written(groups))
    assert len(found.links) == 8 * len(links)


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_cuts_are_the_common_ends(a, b):
    a, b = sorted(a | {61}), sorted(b | {61})
    common = sorted(set(a) & set(b))
    assert common_cuts(a, b) == [(a.index(end) + 1, b.index(end) + 1) for end in common]


@pytest.mark.parametrize("chunk_links", [1, 2_000_000])
def test_documents_equal_brute_force(spark, aligner, libraries, chunk_links):
    texts = TEXTS[:8] + TEXTS[9:]
    rows = spark.createDataFrame([(i if i else None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, pair string")
    own = [expected(aligner, libraries, t) for t in texts]
    docs = Counter(pair for *_, links in own for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in docs.items():
        most[a] = max(most[a], n)
    want = []
    for i, (a, b, groups, links) in enumerate(own):
        best = sum(docs[link] == most[link[0]] for link in links)
        digest = sha256(written(groups).encode()).hexdigest() if groups else ""
        want.append((i or None, len(a), len(b), len(groups), len(links), best, sum(docs[link] for link in links), digest))
    found = [tuple(r) for r in align_documents(rows, chunk_links=chunk_links).collect()]
    assert sorted(found, key=repr) == sorted(want, key=repr)


def test_very_long_words_and_empty_tables(spark, aligner, libraries):
    rows = spark.createDataFrame([(1, TEXTS[8])], "doc_id long, text string")
    a, b, groups, _ = expected(aligner, libraries, TEXTS[8])
    found = align_documents(rows).first()
    assert (found.n_a, found.n_b, found.n_groups) == (len(a), len(b), len(groups))
    assert align_documents(rows.limit(0)).count() == 0

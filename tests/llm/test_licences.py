"""Licences in documents that were made up for the test."""

import random
import re

from larder.llm import licences


def split(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_phrases_are_found_at_every_place(spark):
    rng = random.Random(3)
    parts = [*licences.PHRASES, "MIT", "license", "cc", "by", "É public", "apache", "gnu general", "x-y"]
    texts = [rng.choice([" ", ", ", "-"]).join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(60)] + [None, "", "mit license"]
    rows = [(n, text, 1) for n, text in enumerate(texts)] + [(0, texts[0], 1)]
    got = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string, row int").repartition(3)).collect()
    assert sorted(r.doc_id for r in got) == sorted(n for n, *_ in rows)
    for row in got:
        own = split(texts[row.doc_id])
        there = {(p, k) for p in licences.PHRASES for k in range(len(own)) if own[k : k + len(p.split())] == p.split()}
        assert row.n_words == len(own) and len(row.named) == len(there) and {(p.term, p["at"]) for p in row.named} == there
        assert row.score == 1 if there else 0 <= row.score < 1


def test_notices_are_found_though_edited(spark):
    rng = random.Random(4)
    filler = ["".join(rng.choices("abcdefg", k=6)) for _ in range(300)]
    texts, expected = {}, {}
    for n, notice in enumerate(licences.NOTICES):
        own = notice.text.split()
        texts[n] = " ".join([*rng.choices(filler, k=50 * n), *own, *rng.choices(filler, k=20)])
        end = len(own) - 4
        texts[100 + n] = " ".join([*filler[:30], *own[:end], "new", "words", *own[end + 1 :]])
        rng.shuffle(own)
        texts[200 + n] = " ".join(own)
        expected |= {n: [notice.label], 100 + n: [notice.label], 200 + n: []}
    texts |= {300: licences.NOTICES[0].text.replace("without restriction", "within limits"), 301: None}  # a key phrase is missing
    documents = spark.createDataFrame([*texts.items()] + [(1000 + n, " ".join(rng.choices(filler, k=40))) for n in range(200)], "doc_id long, text string")
    got = {r.doc_id: r for r in licences.find_licences(documents).collect()}
    assert {n: got[n].noticed for n in expected} == expected
    assert got[300].noticed == got[301].noticed == [] and 0 < got[300].score < 1 and got[301].score == 0
    assert licences.find_licences(documents.limit(0)).count() == 0

import random
import re

from pyspark.sql import functions as F

from nutrilake.llm import decontamination as D
from tests.llm.conftest import ODD_TEXTS

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items, size=13):
    words, hit, found = split(text), set(), set()
    for item, passage in items:
        own = split(passage)
        n = min(size, len(own))
        phrases = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in phrases:
                hit.update(range(i, i + n))
                found.add(item)
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def test_hits_equal_a_scan_of_every_window(spark, texts, monkeypatch):
    monkeypatch.setattr(D, "PART_CHARACTERS", 900)
    passages = texts(25, 40, seed=3)
    items = [*enumerate(passages), (100, "one"), (101, None), (102, "..."), (103, passages[0])]
    r = random.Random(1)
    bodies = [t + " " + r.choice(passages) + "\n" + t for t in texts(60, 30, seed=4)] + texts(60, 30, seed=5) + ODD_TEXTS
    documents = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, text string").withColumn("items", F.lit("clash"))
    hits = D.contamination(D.benchmark_hits(documents, spark.createDataFrame(items, "item_id long, text string")))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in hits.collect()}
    assert got == {i: expected(t, items) for i, t in enumerate(bodies)}
    assert {v[3] for v in got.values()} == {True, False}


def test_without_benchmark_or_documents(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert {(r.doc_id, r.n_words, len(r.spans)) for r in D.benchmark_hits(documents, none).collect()} == {(1, 2, 0), (2, 0, 0)}
    assert D.benchmark_hits(documents.limit(0), none).collect() == []


def near(text, items, percent=80, slack=2, size=13):
    words, found = split(text), {}
    for item, passage in items:
        own = split(passage)
        n = min(size, len(own))
        for i in range(len(own) - n + 1 if own else 0):
            for start in range(-n - slack, len(words) + slack):
                count = sum(own[i + o] in words[max(start + o - slack, 0) : max(start + o + slack + 1, 0)] for o in range(n))
                if 100 * count >= percent * n:
                    found[item] = max(found.get(item, 0), count)
    return found


def test_near_matches_equal_a_scan_of_every_place(spark, texts):
    items = [*enumerate(texts(6, 20, seed=6)), (50, None)]
    r = random.Random(2)
    bodies = [None, "", "?"]
    for _, passage in items[:6] * 3:
        words = passage.split()
        for _ in range(r.randrange(4)):
            words[r.randrange(len(words))] = "altered"
        words.insert(r.randrange(len(words)), "inserted")
        bodies.append(" ".join(["before"] * r.randrange(3) + words))
    documents = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, text string")
    rows = D.near_matches(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    want = {(d, i): n for d, t in enumerate(bodies) for i, n in near(t, items).items()}
    assert want and {(r.doc_id, r.item_id): r.n_found for r in rows} == want and len(rows) == len(want)


def test_items_without_an_id_still_cover_words(spark):
    documents = spark.createDataFrame([(1, "one two three four")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "two three"), (5, "four")], "item_id long, text string")
    row = D.benchmark_hits(documents, items).first()
    assert row["items"] == [5] and [tuple(s) for s in row.spans] == [(1, 4)]

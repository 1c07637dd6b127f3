import random
import re
from collections import Counter

import pytest

from nutrilake.llm import substring_dedup as S
from nutrilake.llm import words as word_tools
from tests.llm.conftest import ODD_TEXTS


@pytest.mark.parametrize("size, round_bits", [(7, 12), (8, 3), (35, 12)])
def test_spans_equal_a_count_of_every_window(spark, texts, monkeypatch, size, round_bits):
    monkeypatch.setattr(word_tools, "ROUND_BITS", round_bits)
    r = random.Random(size)
    passages = [p.split() for p in texts(12, 90, seed=8)]
    bodies = texts(120, 80, seed=9) + ODD_TEXTS
    for _ in range(60):
        own, p = r.choice(bodies[:120]).split(), r.choice(passages)
        at, a = r.randrange(len(own) + 1), r.randrange(len(p))
        bodies.append(r.choice([" ", "\t"]).join(own[:at] + p[a : a + r.randint(size - 2, 80)] + own[at:]))
    words = [re.findall(r"[^\x20\x09-\x0D]+", b or "") for b in bodies]
    times = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    want = {}
    for d, w in enumerate(words):
        gone = {j for i in range(len(w) - size + 1) if times[tuple(w[i : i + size])] > 1 for j in range(i, i + size)}
        want[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    documents = spark.createDataFrame([(i, b, "clash") for i, b in enumerate(bodies)], "doc_id long, text string, spans string").repartition(6)
    got = {x.doc_id: (x.n_words, sum(s.end - s.start for s in x.spans), x.kept_text) for x in S.repeated_passages(documents, size).collect()}
    assert got == want and sum(v[1] > 0 for v in want.values()) > 40


def test_empty_table_and_missing_ids(spark):
    assert S.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    text = " ".join(map(str, range(50)))
    rows = spark.createDataFrame([(None, text), (None, text), (3, text)], "doc_id long, text string")
    assert sorted((x.doc_id or 0, x.kept_text) for x in S.repeated_passages(rows).collect()) == [(0, ""), (0, ""), (3, "")]


@pytest.mark.parametrize("doc_id", [None, 3])
def test_different_texts_that_share_an_id_or_have_none(spark, doc_id):
    passage = " ".join(map(str, range(50)))
    own = " ".join(f"w{i}" for i in range(300))
    rows = spark.createDataFrame([(doc_id, f"{own} {passage}"), (doc_id, f"{passage} end"), (doc_id, "short")], "doc_id long, text string").coalesce(1)
    assert sorted(x.kept_text for x in S.repeated_passages(rows).collect()) == ["end", "short", own]

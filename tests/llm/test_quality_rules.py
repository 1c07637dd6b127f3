import re
from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from nutrilake.llm import quality_rules as Q
from tests.llm.conftest import ODD_TEXTS

LABELS = "doc_id long, quality int"


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    covered = {i + k for i, r in enumerate(runs) if times[r] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)]


def test_counts(spark, texts):
    bodies = texts(80, 90, seed=5) + ODD_TEXTS + ["a b c a b c", "a a a a", "a b c d\na b c d\n \n \na b", "\x1c \x85    |", "b퟿\U0001f600 #"]
    bodies = [b.encode("utf-8", "ignore").decode() if b else b for b in bodies]
    documents = spark.createDataFrame([(i, "en", b, 1) for i, b in enumerate(bodies)], "doc_id long, lang string, text string, n_words int")
    got = {r.doc_id: [r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words] for r in Q.text_counts(documents).collect()}
    assert got == {i: counts(b) for i, b in enumerate(bodies)}


def test_binomial_tail(spark):
    cases = [(k, n) for n in (1, 2, 7, 50, 900, 5000) for k in (0, 1, 3, 9, 40) if k <= n]
    rate = 0.01
    rows = spark.createDataFrame(cases, "k long, n long").withColumn("p", Q.chance_of_at_most(F.col("k"), F.col("n"), rate)).collect()
    for r in rows:
        exact = sum(comb(r.n, i) * rate**i * (1 - rate) ** (r.n - i) for i in range(r.k + 1))
        assert r.p == pytest.approx(1.0 if r.k > r.n * rate else exact, rel=1e-8)


def test_cutoffs_reject_bad_documents_and_spare_good_ones(spark):
    good = " ".join(f"word{i}" for i in range(60))
    documents, labels = [], []
    for i in range(4000):
        bad = i % 4 == 0
        lang = [None, "en"][i % 3 > 0]
        # Of the good English texts three are full of symbols as well.
        documents.append((i, lang, good + (" #" * 40 if bad or i % 1500 == 1 else " end")))
        labels.append((i, 0 if bad else 1))
    documents += [(9000, "de", good + " #" * 40), (9001, "en", "too short"), (9002, "en", None), (9003, "en", "a b c " * 30), (None, "en", good), (1, "en", good)]
    labels += [(1, 0), (7, None)]
    docs = spark.createDataFrame(documents, "doc_id long, lang string, text string").withColumn("cutoffs", F.lit(1))
    rows = Q.judge_documents(docs, spark.createDataFrame(labels, LABELS)).collect()
    assert len(rows) == len(documents)
    kept = {(r.doc_id, r.lang): r for r in rows}
    assert all(kept[i, [None, "en"][i % 3 > 0]].failed_rules[:1] == ["symbols"] for i in range(0, 4000, 4))
    assert kept[9000, "de"].kept, "a language without labels is judged by the base checks only"
    assert [kept[i, "en"].base_failed for i in (9001, 9002, 9003)] == [True] * 3
    assert not any(kept[i, "en"].kept for i in (9001, 9002, 9003)) and kept[None, "en"].kept


def test_few_labels_admit_no_cutoff(spark):
    documents = spark.createDataFrame([(i, "en", f"w{i} # " * 30 + " ".join(f"x{j}" for j in range(90))) for i in range(60)], "doc_id long, lang string, text string")
    judged = Q.judge_documents(documents, spark.createDataFrame([(i, i % 2) for i in range(60)], LABELS))
    assert all(r.kept for r in judged.collect())


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert Q.judge_documents(documents, spark.createDataFrame([], LABELS)).collect() == []

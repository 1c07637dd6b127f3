import re
from itertools import permutations

from nutrilake.llm import filter_audit
from tests.llm.conftest import ODD_TEXTS


def failed(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    out = {"A"} if len(words) < 200 else set()
    out |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
    out |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 3 * len(text) else set()
    out |= {"D"} if re.search(r"[#$%&*|]", text) else set()
    return out | ({"E"} if earlier else set())


def expected(rows, good, toxic):
    parts = {}
    for doc_id, lang, text in rows:
        text = text or ""
        earlier = any((t or "") == text and d is not None and (doc_id is None or d < doc_id) for d, _, t in rows)
        parts.setdefault(lang or "", []).append((doc_id, failed(text, earlier)))
    out = {}
    for part, documents in parts.items():
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = documents
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                fails = sum(name in f for _, f in documents)
                alone = sum(f == {name} for _, f in documents)
                removed_by[name] += len(gone)
                lost = [sum(d in marked for d, _ in gone) for marked in (good, toxic)]
                out[part, "".join(order), step] = [len(left), len(gone), fails - len(gone), alone, *lost]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(removed_by[order[step - 1]])
    return out


def test_audit_equals_running_every_order(spark, texts):
    bodies = texts(60, 20, seed=3) + ODD_TEXTS + ["#", "Word " * 250, "aé " * 201 + "AB", " ".join(f"w{i}" for i in range(300)), " ".join(f"w{i}" for i in range(200)) + " $"] * 2
    rows = [(None if i in (3, 70) else i, [None, "", "en", "fr"][i % 4], b) for i, b in enumerate(bodies)]
    rows += rows[5:8]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, len(rows), 3)] + [(3, None, None), (None, 1, 1), (6, 1, 1)]
    documents = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, lang string, text string, mask int, part string")
    got = filter_audit.audit_filters(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in got.collect()}
    marked = [{d for d, *marks in labels if d is not None and marks[k] == 1} for k in (0, 1)]
    assert got == expected(rows, *marked)


def test_counters_do_not_overflow():
    every = filter_audit.unpack((1 << 62) * filter_audit.packed_outcomes()[31])
    assert (every["removed"][:, 0] == 1 << 62).all() and not every["removed"][:, 1:].any()
    assert (every["redundant"][:, 1:] == 1 << 62).all() and not every["kept"].any()


def test_empty_table(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(spark.createDataFrame([], "doc_id long, lang string, text string"), labels).collect() == []

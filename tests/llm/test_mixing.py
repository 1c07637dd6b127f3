import re
from collections import defaultdict

from nutrilake.llm import mixing
from tests.llm.conftest import ODD_TEXTS


def targets(sizes):
    """Share out by weight, again and again, until no source exceeds its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(names)}
    full, total = {}, sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        level = (total - sum(full.values())) / max(1, sum(weight[s] for s in rest))
        over = {s: 3 * sizes[s] for s in rest if weight[s] * level > 3 * sizes[s]}
        if not over:
            return full | {s: weight[s] * level for s in rest}
        full |= over


def test_sources_meet_their_targets(spark, texts):
    bodies = texts(3000, 30, seed=1) + ODD_TEXTS
    sources = [None if i % 7 == 0 else "hot" if i % 3 else f"s{i % 11}" for i in range(len(bodies))]
    rows = [(i, s, b) for i, (s, b) in enumerate(zip(sources, bodies))] + [(90_000, "empty", "")]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: r for r in mixing.mix_sources(documents).collect()}
    assert len(got) == len(rows)
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for i, s, b in rows:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", b or ""))
        assert got[i]["size"] == n and 0 <= got[i].copies <= 3
        sizes[s] += n
        longest[s] = max(longest[s], n)
        taken[s] += n * got[i].copies
    want = targets(sizes)
    for i, s, b in rows:
        assert got[i].source_size == sizes[s]
        assert abs(got[i].target - want[s]) < 1e-6 * max(1, want[s])
        assert abs(taken[s] - want[s]) <= longest[s]
    again = {r.doc_id: r.copies for r in mixing.mix_sources(documents.repartition(5)).collect()}
    assert again == {i: r.copies for i, r in got.items()}


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).collect() == []


def test_rows_without_or_with_shared_ids_are_drawn_one_by_one(spark):
    rows = [(None if i % 2 else 7, "a", f"w{i} x") for i in range(1000)] + [(i, "b", "y " * 10) for i in range(40)] + [(i, "c", "") for i in range(50)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.mix_sources(documents).collect()
    taken = sum(r["size"] * r.copies for r in got if r.source == "a")
    target = next(r.target for r in got if r.source == "a")
    assert len(got) == len(rows) and abs(taken - target) <= 2 and all(r.copies <= mixing.MOST_COPIES for r in got)

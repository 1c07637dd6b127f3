import numpy as np

from nutrilake.llm.components import connected_components
from nutrilake.llm.embedding_dedup import near_duplicate_vectors


def reach(n, pairs):
    root = list(range(n))
    for _ in range(n):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_links_equal_all_pairs(spark):
    r = np.random.default_rng(1)
    centres = r.normal(size=(12, 16))
    rows = []
    for i in range(240):
        v = centres[r.integers(12)] + r.normal(size=16) * r.choice([0.0, 0.1, 0.28, 0.4])
        rows.append((i, [float(np.float32(c)) for c in v * r.choice([1, 1e-3, 50])], int(i % 3) if i % 17 else None))
    rows += [(300, rows[1][1], 1), (301, rows[1][1], 1), (302, None, 1), (303, [0.0] * 16, 1), (304, [float("nan")] * 16, 1), (305, [], 1), (306, [1.0, None], 1), (307, [1.0, 2.0], 1), (308, [2.0, 4.0], 1)]
    usable = {i: np.array(v) for i, v, label in rows if v and label is not None and None not in v and np.isfinite(v).all() and any(v)}
    labels = {i: label for i, _, label in rows}
    pairs = [
        (a, b) for a in usable for b in usable
        if a < b and labels[a] == labels[b] and len(usable[a]) == len(usable[b]) and usable[a] @ usable[b] / np.sqrt(usable[a] @ usable[a] * (usable[b] @ usable[b])) >= 0.93
    ]
    root = reach(310, pairs)
    want = {i: (sum(i in p for p in pairs), root[i]) for i, _, _ in rows}
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {x.vec_id: (x.n_links, x.component_id) for x in near_duplicate_vectors(vectors, tile=30).collect()}
    assert len(pairs) > 100 and got == want


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 400)] + [(900, 800), (800, 850), (5, 5)]
    got = {x.id: x.component for x in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(401)} | {800: 800, 850: 800, 900: 800}


def test_one_row_for_each_vector_when_ids_repeat(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.01], 1), (3, None, 1), (3, None, 1), (4, [1.0, float("nan")], None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted(map(tuple, near_duplicate_vectors(vectors).collect()))
    assert got == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3), (3, 0, 3), (4, 0, 4)]

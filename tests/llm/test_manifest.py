import hashlib
import zlib
from collections import defaultdict

import pytest

from nutrilake.llm import manifest
from tests.llm.conftest import ODD_TEXTS

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, path int"


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The single node above ``nodes``, and for each of them what the fold needs: (index, siblings) by level."""
    places, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, p in enumerate(places):
            run = nodes[p - p % 2 : p - p % 2 + 2]
            paths[i].append((p % 2, run[1 - p % 2] if len(run) > 1 else ""))
            places[i] = p // 2
        nodes = [h("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def expected(rows):
    trees = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        trees[row[2]].append(row)
    names = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = {n: climb([leaf(r) for r in trees[n]]) for n in names}
    root, above = climb([built[n][0] for n in names])
    out = []
    for name, upper in zip(names, above):
        for row, path in zip(trees[name], built[name][1]):
            path = path + upper
            tampered = zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[0] is not None and row[3] is not None
            node = leaf((*row[:3], row[3] + 1, row[4])) if tampered else leaf(row)
            for right, sibling in path:
                node = h(sibling + node if right else node + sibling)
            assert (node == root) != tampered
            out.append((row[0], leaf(row), built[name][0], root, h("".join(s for _, s in path)), node, not tampered))
    return out


@pytest.mark.parametrize("bits", [2, 10])
def test_every_row_has_its_proof(spark, texts, bits):
    langs = [None, "", "en", "é", "fr", "en", "en"]
    bodies = texts(150, 8) + ODD_TEXTS
    # Ids far apart, negative, repeated in other languages and in the same one, and missing.
    ids = [0, -5, 1 << 40, (1 << 62) + 3, None, None, 7, 7, 7, -(1 << 50), *range(40_000, 40_000 + len(bodies) - 10)]
    rows = [(d, None if i % 5 == 0 else f"s{i % 3}", "en" if i in (6, 7) else langs[i % 7], None if i % 11 == 0 else i, b) for i, (d, b) in enumerate(zip(ids, bodies))]
    rows += rows[20:23]
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = sorted(map(tuple, manifest.merkle_manifest(documents, bits).collect()), key=repr)
    assert got == sorted(expected(rows), key=repr)


def test_few_rows(spark):
    one = (3, "s", "en", 5, "abcde")
    assert [tuple(r) for r in manifest.merkle_manifest(spark.createDataFrame([(*one, "x", 1)], SCHEMA)).collect()] == expected([one])
    assert manifest.merkle_manifest(spark.createDataFrame([], SCHEMA)).collect() == []

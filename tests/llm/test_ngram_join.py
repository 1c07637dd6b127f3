import re

import pytest

from nutrilake.llm import set_groups, words as word_tools
from nutrilake.llm.ngram_join import ngram_classes
from tests.llm.conftest import ODD_TEXTS


def shingles(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


# The first case compares groups tile by tile, deals lookups in three rounds and adds counts in three stages.
@pytest.mark.parametrize("tile, round_bits, fan_in", [(20, 3, 2), (2048, 12, 256)])
def test_classes_equal_all_pairs(spark, texts, monkeypatch, tile, round_bits, fan_in):
    monkeypatch.setattr(set_groups, "TILE", tile)
    monkeypatch.setattr(set_groups, "FAN_IN", fan_in)
    monkeypatch.setattr(word_tools, "ROUND_BITS", round_bits)
    bodies = texts(350, 150, seed=2) + texts(150, 12, seed=3) + ODD_TEXTS + ODD_TEXTS
    sets = [shingles(b) for b in bodies]
    root = list(range(len(sets)))
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    assert sum(sets[a] != sets[b] for a, b in pairs) > 50
    while any(root[a] != root[b] for a, b in pairs):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    documents = spark.createDataFrame([(i, b, 0) for i, b in enumerate(bodies)], "doc_id long, text string, fp int").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_classes(documents).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_empty_table(spark):
    assert ngram_classes(spark.createDataFrame([], "doc_id long, text string")).collect() == []

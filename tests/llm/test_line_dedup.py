import random
import re

import pytest

from nutrilake.llm import line_dedup, set_groups
from tests.llm.conftest import ODD_TEXTS


def tokens(line):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("tile, chunk", [(25, 50), (2048, 2_000_000)])
def test_lines_equal_a_scan_of_earlier_lines(spark, texts, monkeypatch, tile, chunk):
    monkeypatch.setattr(set_groups, "TILE", tile)
    monkeypatch.setattr(line_dedup, "CHUNK", chunk)
    r = random.Random(4)
    lines = [t.replace("\n", " ") for t in texts(400, 70, seed=6)]
    bodies = ["\n".join(r.choice(lines) for _ in range(r.randint(1, 5))) + r.choice(["", "\n", "\n\nyes", "\nYes", "\nyes and  no", "\none two three four"]) for _ in range(150)] + ODD_TEXTS
    earlier, want = [], {}
    for i, body in enumerate(bodies):
        kept = []
        for line in (body or "").split("\n"):
            own = tokens(line)
            if not own or not any(100 * len(own & e) >= 80 * len(own | e) for e in earlier):
                kept.append(line)
            if own:
                earlier.append(own)
        want[i] = None if body is None else "\n".join(kept)
    assert sum(want[i] != b for i, b in enumerate(bodies)) > 60
    rows = [(b, i, "clash") for i, b in enumerate(bodies)] + [(bodies[0], None, "no id")]
    documents = spark.createDataFrame(rows, "text string, doc_id long, n_removed string").repartition(4)
    got = line_dedup.drop_repeated_lines(documents).collect()
    assert {x.doc_id: x.text for x in got} == want | {None: bodies[0]}
    assert all(x.n_removed == len((bodies[x.doc_id] or "").split("\n")) - len((x.text or "").split("\n")) for x in got if x.doc_id is not None and x.text)


def test_texts_that_share_an_id_keep_their_own_lines(spark):
    rows = [(1, "first line here\nonly in one"), (2, "something else\nfirst line here"), (2, "only in two\nand this as well"), (3, "equal rows"), (3, "equal rows")]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((x.doc_id, x.text, x.n_removed) for x in got.collect()) == [(1, rows[0][1], 0), (2, rows[2][1], 0), (2, "something else", 1), (3, "equal rows", 0), (3, "equal rows", 0)]


def test_empty_table(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []

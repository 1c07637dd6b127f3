import random

import pytest
from nutrilake.llm import chat


@pytest.mark.parametrize("piece", [3, 1000])
def test_only_maximal_conversations_stay(spark, monkeypatch, piece):
    monkeypatch.setattr(chat, "PIECE_TURNS", piece)
    r = random.Random(5)
    # Made-up chat turns.
    logs = {}
    for c in range(120):
        base = list(r.choice(list(logs.values()))) if logs and r.random() < 0.7 else []
        base = base[: r.randint(0, len(base))]
        logs[c] = base + [(r.choice(["user", "assistant", None]), r.choice(["yes", "no", "", None, "<|im_end|>", "long " * 50])) for _ in range(r.randint(0 if base else 1, 4))]
    rows = [(c, i + c % 2, role, text, "clash") for c, turns in logs.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "stray", "clash"))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(5)
    kept = {x.conv_id for x in chat.maximal_conversations(table).collect()}
    want = {c for c, t in logs.items() if not any(o[: len(t)] == t and (len(o) > len(t) or d < c) for d, o in logs.items() if d != c)}
    assert kept == want and len(kept) < 120
    texts = {}
    for x in chat.render(table).orderBy("conv_id", "piece").collect():
        assert x.n_turns <= piece
        texts[x.conv_id] = texts.get(x.conv_id, "") + x.text
    assert texts == {
        c: "".join(f"<|im_start|>{role or 'unknown'}\n{(text or '').replace('<|', '< |')}<|im_end|>\n" for role, text in t) for c, t in logs.items()
    }


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.maximal_conversations(empty).collect() == [] and chat.render(empty).collect() == []

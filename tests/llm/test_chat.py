"""Conversations survive formatting, and budgets and masks hold."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

from credora.llm import chat


def made_up_turns():
    """Invented chat turns, some of them made of control strings."""
    rng = random.Random(6)
    bits = ["<|", "|>", "</s>", "<s>", "[INST]", "[/INST]", "\\", "<", "[", "\n", "é", " word", " another", "<|user|>\n", "😀"]
    say = lambda n: "".join(rng.choice(bits) for _ in range(n))
    rows = []
    for conv in range(40):
        turns = rng.randint(1, 30)
        rows += [(conv, 0, "system", say(9))] if conv % 2 else []
        rows += [(conv, k + 1, ["user", "assistant"][k % 2], say(rng.choice([0, 5, 40, 300]))) for k in range(turns)]
    return [*rows, (1, None, None, None), (50, 0, "assistant", None), (None, 0, "user", "a"), (3, 1, "user", "again"), (3, 1, "user", "again"), (60, 0, "to|>ol", "x")]


def test_windows_read_back_to_the_same_turns(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn int, role string, text string, window string").repartition(3)
    found = {r.conv_id: r for r in chat.read_back(chat.format_conversations(turns, budget=100, history=30)).collect()}
    key = lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", (r[3] or "").encode())
    conversations = groupby(sorted(rows, key=key), key=lambda r: r[0])
    for conv, group in conversations:
        said = [(r[2] or "", r[3] or "") for r in group]
        learned = "".join(t for role, t in said if role == "assistant")
        r = found.pop(conv)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in said).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(said), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert not found and chat.conversation_report(turns.limit(0)).count() == 0


def test_windows_keep_budget_system_turn_and_history(spark):
    rows = [(1, 0, "system", "be kind"), *((1, k, ["assistant", "user"][k % 2], "word " * 10 + str(k)) for k in range(1, 40))]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    windows = chat.format_conversations(turns, budget=60, history=26).orderBy("window").collect()
    assert len(windows) > 10
    for w in windows:
        said = chat.TURN.findall(w.text)
        assert said[0] == ("system", "be kind") and sum(len(t.split()) + 2 for _, t in said) <= 60
        assert w.window == 0 or w.n_repeated == 3

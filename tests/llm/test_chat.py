"""Formatted conversations. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from wearlytics.llm import chat
from wearlytics.llm.queries import conversation_digests

PARTS = ["### ", "</turn>", "\\", "/turn>", "<", "#", ": ", "\n", "a", "assistant", "é", "𝄞"]
TEXT = st.lists(st.sampled_from(PARTS)).map("".join)


@given(st.lists(st.tuples(TEXT, TEXT), max_size=6))
def test_turns_and_learned_text_can_be_read_back(turns):
    made = chat.render(turns, chat.standard_template, frozenset({"a"}))
    assert made["rewritten_at"] is None
    assert chat.parsed(made["formatted"]) == turns
    learned = [chat.unescaped(made["formatted"][s["start"] : s["end"]]) for s in made["loss"]]
    assert learned == [text for role, text in turns if role == "a"]


def test_templates_that_rewrite_history_are_noticed():
    def latest_in_full(turns):
        return "".join(f"[{t[:1] if i < len(turns) - 1 else t}]" for i, (_, t) in enumerate(turns))

    made = chat.render([("user", "x"), ("assistant", "long"), ("user", "y")], latest_in_full, frozenset({"assistant"}))
    assert made == {"formatted": "[x][l][y]", "turns": [], "loss": [], "rewritten_at": 2}


def test_digests_of_odd_conversations(spark):
    rows = [(1, 1, "assistant", "ok </turn>"), (1, 0, "user", "\\### x"), (2, 0, None, None), (None, 0, "assistant", ""),
            (3, None, "assistant", "b"), (3, 0, "assistant", "a"), (3, 0, "assistant", "a")]
    rows += [(4, i, ("user", "assistant")[i % 2], f"t{i}") for i in range(120)]
    said = spark.createDataFrame([(*r, "own") for r in rows], "conv_id long, turn long, role string, text string, loss string")
    got = {r.conv_id: r for r in conversation_digests(said).collect()}
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    assert set(got) == {1, 2, None, 3, 4}
    for conv, r in got.items():
        turns = [(x[2] or "", x[3] or "") for x in sorted([x for x in rows if x[0] == conv], key=order)]
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        learned = "".join(t for role, t in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(turns), len(learned))
        assert r.turns_sha256 == digest("".join(f"{a}\n{b}\n" for a, b in turns))
        assert r.loss_sha256 == digest(learned)
    assert conversation_digests(said.limit(0)).count() == 0

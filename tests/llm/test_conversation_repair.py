"""Conversation repair against a search over all edits.  The turns are made up for the test."""

import hashlib
import random

import pytest

from follownet.llm import conversation_repair
from follownet.llm.conversation_repair import cheapest_edits, repair_conversations

END_STATES = ("", "a")


def all_edits(turns):
    """Cheapest audit over the states of the grammar, one turn or insertion at a time."""
    states = {"": (0, "")}
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}

    def insert(found):
        for _ in range(3):
            for last, (cost, audit) in list(found.items()):
                new, role = (cost + 5, audit + "I"), follow[last]
                found[role] = min(found.get(role, new), new)
        return found

    states = insert(states)
    for t in turns:
        found = {}
        for last, (cost, audit) in states.items():
            options = [(last, 2, "D")]
            if t != "-":
                extra = 5 if t.isupper() else 0
                options.append((follow[last], extra + (t.lower() != follow[last]), "K" if t.lower() == follow[last] else "R"))
                if t.lower() == "s" and last == "":
                    options.append(("s", extra, "K"))
            for role, price, edit in options:
                new = (cost + price, audit + edit)
                found[role] = min(found.get(role, new), new)
        states = insert(found)
    return min(states[s] for s in END_STATES if s in states)


@pytest.mark.parametrize("piece", [3, 32])
def test_cheapest_edits_match_a_full_search(monkeypatch, piece):
    monkeypatch.setattr(conversation_repair, "PIECE", piece)
    cheapest_edits.cache_clear()
    draw = random.Random(piece)
    for _ in range(600):
        turns = "".join(draw.choices("suaxSUAX-", [1, 5, 5, 1, 1, 1, 1, 1, 1], k=draw.randrange(0, 11)))
        assert cheapest_edits(turns) == all_edits(turns), turns
    cheapest_edits.cache_clear()


def test_a_long_conversation_is_aligned_in_pieces():
    assert cheapest_edits("s" + "ua" * 50_000 + "-") == (2, "K" * 100_001 + "D")


def row(found, conv_id):
    return next(tuple(r)[1:] for r in found if r.conv_id == conv_id)


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_and_repaired_text(spark):
    turns = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes! "), (1, 4, "user", "Hi."), (1, 5, "user", "And\nthen?"),
             (1, 6, "assistant", "Cut off"), (2, None, None, None), (2, 3, "system", "Be kind."), (2, 4, "user", "Help!"),
             (2, 5, "user", "Please help."), (None, 1, "user", "Lost."), (3, 0, "assistant", "Begun late."), (3, 1, "user", ""),
             (4, 0, "user", "word " * 30_000 + "."), (4, 1, "assistant", "So?")]
    rows = [(*t, "kept", 0) for t in turns]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string, at int")
    found = repair_conversations(df.repartition(5)).collect()
    # Columns: gaps, blank, duplicate, truncated, illegal, cost, audit, digest.
    assert row(found, 1) == (2, 0, 1, 1, 1, 6, "KKDDD", digest("user:Hi.", "assistant:Yes! "))
    assert row(found, 2) == (0, 1, 0, 0, 2, 3, "DKKR", digest("system:Be kind.", "user:Help!", "assistant:Please help."))
    assert row(found, None) == (0, 0, 0, 0, 0, 2, "D", digest(""))
    assert row(found, 3) == (0, 1, 0, 0, 0, 4, "DD", digest(""))
    assert row(found, 4)[5:7] == (0, "KK")
    assert repair_conversations(df.limit(0)).collect() == []

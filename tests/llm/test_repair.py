"""Conversation repair against a search that spells out every audit. All chats are made up."""

import random

from forumlens.llm import audits, repair

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def plain_audit(turns):
    """Cheapest audit of (initial, fault) turns, from the last turn to the first."""
    best = None
    for i in range(len(turns), -1, -1):
        here = {}
        for state in NEXT:
            if i == len(turns):
                here[state] = (0, "") if state in ("", "a") else (10**9, "")
                continue
            initial, fault = turns[i]
            extra = 3 if fault == "truncated" else 0
            options = [(best[state][0] + 4, "D" + best[state][1])]
            if fault not in ("blank", "duplicate"):
                options.append((best[NEXT[state]][0] + extra + 3, "R" + best[NEXT[state]][1]))
                if initial == NEXT[state] or (state == "" and initial == "s"):
                    options.append((best[initial][0] + extra, "K" + best[initial][1]))
            here[state] = min(options)
        for _ in range(3):
            for state in NEXT:
                cost, audit = here[NEXT[state]]
                here[state] = min(here[state], (cost + 3, "I" + audit))
        best = here
    return best[""]


def audit_of(turns):
    search = audits.start()
    for initial, fault in turns:
        search = audits.follow(search, initial, fault in ("blank", "duplicate"), fault == "truncated")
    return audits.cheapest(search)


def test_audits_match_the_plain_search():
    rng = random.Random(1)
    for _ in range(3000):
        turns = [(rng.choice("suuaaax"), rng.choice([None, None, None, "truncated", "blank", "duplicate"])) for _ in range(rng.randrange(12))]
        assert audit_of(turns) == plain_audit(turns)


def test_long_ties_are_settled():
    turns = [("a", None), ("u", "truncated")] * 400
    assert audit_of(turns) == plain_audit(turns)


def test_equal_hashes_are_verified(monkeypatch):
    monkeypatch.setattr(audits, "_PRIME", 2)
    rng = random.Random(2)
    for _ in range(300):
        turns = [(rng.choice("sua"), rng.choice([None, "truncated"])) for _ in range(10)]
        assert audit_of(turns) == plain_audit(turns)


TURNS = [
    (1, 0, "user", "Hi there."),
    (1, 1, "assistant", "Hello!"),
    (1, 3, "assistant", "Hello!"),
    (1, 4, "user", "And then"),
    (2, None, None, None),
    (2, None, "user", " \n"),
    (None, 7, "user", "No number?"),
]


def test_repaired_turns(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    found = repair.find_repairs(turns)
    rows = {r["conv_id"]: tuple(r)[1:] for r in found.collect()}
    assert rows == {1: (1, 0, 1, 1, 1, 8, "KKDD"), 2: (0, 2, 0, 0, 1, 8, "DD"), None: (0, 0, 0, 0, 0, 3, "KI")}
    kept = repair.repaired_turns(turns, found).collect()
    assert sorted(map(tuple, kept), key=repr) == [
        (1, 0, "user", "Hi there."),
        (1, 1, "assistant", "Hello!"),
        (None, 0, "user", "No number?"),
        (None, 1, "assistant", ""),
    ]


def test_every_conversation_gets_one_row(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "conv_id long")
    rows = {r["conv_id"]: r for r in repair.conversation_repairs(turns.where("conv_id = 1"), ids).collect()}
    assert len(rows) == 4
    assert rows[1]["audit"] == "KKDD"
    assert (rows[3]["audit"], rows[3]["cost"]) == ("", 0)
    assert repair.conversation_repairs(turns.limit(0), ids.limit(0)).count() == 0

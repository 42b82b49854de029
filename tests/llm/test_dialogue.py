"""Repair of small conversations; all turns are made up for the tests."""

import hashlib

from meshwork.llm import dialogue

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def audits(spark, *conversations):
    rows = [
        (number, turn, role, text, "extra")
        for number, turns in enumerate(conversations)
        for turn, role, text in turns
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {row["conv_id"]: row for row in dialogue.audit_conversations(turns).collect()}
    repaired = {}
    for row in dialogue.repair_turns(turns).orderBy("conv_id", "place").collect():
        repaired.setdefault(row["conv_id"], []).append((row["edit"], row["role"], row["text"]))
    for number, row in found.items():
        kept = repaired.get(number, [])
        assert "".join(edit for edit, *_ in kept) == row["audit"].replace("D", "")
        lines = "\n".join(f"{role}:{text}" for _, role, text in kept)
        assert row["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
    return [found[number] for number in range(len(conversations))], [repaired.get(n, []) for n in range(len(conversations))]


def test_sound_and_broken_conversations(spark):
    sound = [(0, "system", "Be kind."), (1, "user", "Hello!"), (2, "assistant", "Hi.")]
    no_answer = [(1, "user", "Hello!")]
    no_question = [(1, "assistant", "Hi."), (2, "user", "Why?"), (3, "assistant", "So.")]
    monologue = [(1, "user", "One."), (2, "user", "Two."), (3, "user", "Three."), (4, "user", "Four.")]
    found, repaired = audits(spark, sound, no_answer, no_question, monologue)
    assert [(row["cost"], row["audit"]) for row in found] == [(0, "KKK"), (3, "KI"), (3, "IKKK"), (6, "KRKR")]
    assert repaired[1] == [("K", "user", "Hello!"), ("I", "assistant", "")]
    assert [row["illegal"] for row in found] == [0, 0, 0, 3]


def test_each_fault_is_counted_once(spark):
    turns = [
        (1, "user", " \t\n"), (1, "user", " \t\n"), (3, "user", "Hello."), (4, "assistant", "I think that  "),
        (9, "user", "Hello."), (None, None, "Who?"), (10, "assistant", None),
    ]
    (row,), _ = audits(spark, turns)
    assert (row["blank"], row["duplicate"], row["truncated"], row["gaps"]) == (3, 1, 1, 5)
    # The turn without number and role comes first, then the two blank ones.
    assert (row["cost"], row["audit"]) == (23, "DDDKKDD")


def test_long_conversations_are_settled_on_the_way(spark):
    turns = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(5000)]
    broken = [t for t in turns if t[0] != 2500]
    copies = [(1, "user", "Same.")] * 300
    found, _ = audits(spark, turns, broken, copies)
    assert [(row["cost"], len(row["audit"]), row["gaps"]) for row in found] == [(0, 5000, 0), (3, 5000, 1), (1199, 301, 0)]


def test_no_rows(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert dialogue.audit_conversations(turns).collect() == dialogue.repair_turns(turns).collect() == []

"""Conversation repair against a search through all short edits.  All turns here are made up for the test."""

import hashlib
import itertools
import re

import pytest

from gridcast.llm import conversations, jobs

SCHEMA = "conv_id long, turn long, role string, text string, place long, edit string, letter string"
SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(letters):
    """The least (cost, audit) over every choice of edits with at most one insert at each place."""
    inserts = [()] + [(("I", r),) for r in "ua"]
    choices = []
    for letter in letters:
        plain = letter.translate(conversations.PLAIN)
        own = [("D", "", 2)]
        if letter not in conversations.DELETED:
            extra = 5 if letter in conversations.TRUNCATED else 0
            own += [("K", plain, extra), ("R", "u", 1 + extra), ("R", "a", 1 + extra)]
        choices += [[("I" * len(i), "".join(r for _, r in i), 5 * len(i)) for i in inserts], own]
    choices.append([("I" * len(i), "".join(r for _, r in i), 5 * len(i)) for i in inserts])
    found = []
    for way in itertools.product(*choices):
        if SOUND.fullmatch("".join(w[1] for w in way)):
            found.append((sum(w[2] for w in way), "".join(w[0] for w in way)))
    return min(found)


@pytest.mark.parametrize("length, kinds", [(0, ""), (1, "suaxSUAX1234"), (2, "suaxSUAX1234"), (3, "suaA2")])
def test_edits_are_the_cheapest_and_least(length, kinds):
    for letters in itertools.product(kinds, repeat=length):
        cost, edits = conversations.cheapest_edits("".join(letters))
        assert (cost, "".join(e for made in edits for e, _ in made)) == cheapest(letters), letters


def test_long_conversations_are_read_in_one_pass():
    cost, edits = conversations.cheapest_edits("s" + "ua" * 200_000 + "u")
    assert cost == 2 and edits[-2] == (("D", None),)


def repaired(spark, rows):
    frame = spark.createDataFrame([(*r, 0, "x", "y") for r in rows], SCHEMA)
    return {r["conv_id"]: r for r in jobs.repaired_conversations(frame).collect()}


def test_each_fault_is_counted_once_and_repaired(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello. \n"), (1, 1, "assistant", "Hello. \n"), (1, 4, "user", " \t"), (1, 5, "user", "cut"),
        (2, 3, "system", "Be kind."), (2, 4, "user", "Why?"), (2, 5, "user", "So!"),
        (3, None, None, None), (3, None, "tool", "x."),
        (None, 0, "user", "No id."), (None, 1, "assistant", "None."),
    ]
    found = repaired(spark, rows)
    counts = {i: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) for i, r in found.items()}
    assert counts == {
        1: (2, 1, 1, 1, 2, 6, "KKDDD"),
        2: (0, 0, 0, 0, 1, 1, "KKR"),
        3: (0, 1, 0, 0, 1, 4, "DD"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1]["repaired_sha256"] == digest("user:Hi.\nassistant:Hello. \n")
    assert found[2]["repaired_sha256"] == digest("system:Be kind.\nuser:Why?\nassistant:So!")
    assert found[3]["repaired_sha256"] == digest("")


def test_a_conversation_longer_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK", 7)
    rows = [(1, n, ("user", "assistant")[n % 2], f"é {n}." * (1 + 5000 * (n == 8))) for n in range(60)]
    found = repaired(spark, [*rows, *rows[:2]])
    assert found[1]["audit"] == "K" + "DK" + "D" + "K" * 58 and found[1]["duplicate"] == 2
    assert found[1]["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for _, _, r, t in rows).encode()).hexdigest()


def test_no_turns(spark):
    assert repaired(spark, []) == {}

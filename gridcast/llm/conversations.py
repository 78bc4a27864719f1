"""Repair of conversations whose turns are missing, doubled, cut off or given to the wrong role.

A sound conversation is empty, or pairs of a user's and an assistant's turn
after at most one system turn.  The turns are parsed from last to first with a
graph-structured stack: every way to edit the turns read so far ends in one of
a few stack tops, and ways that end in the same top are merged, keeping the
one of least cost and, among those, the least audit.  Since all ways through a
top share what is read next, nothing that could still win is lost.  (Read
from the first turn, equal tops could hold audits of which one begins the
other, and the lesser one may lose later.)
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.storage import stored
from gridcast.operators.ranking import rank_sorted

ROLES = {"s": "system", "u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
# Stack tops, and the top after one more role to the left.
NEXT_TOP = {("end", "a"): "answer", ("answer", "u"): "pair", ("pair", "a"): "answer", ("pair", "s"): "opening"}
COMPLETE = ("end", "pair", "opening")
NEIGHBOURS = {"su", "ua", "au"}

# One letter for each turn: its role's initial (x for any other role), and what is wrong with it.
INITIALS = "suax"
TRUNCATED = "SUAX"
DELETED = "1234"
PLAIN = str.maketrans(TRUNCATED + DELETED, INITIALS * 2)

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Turns whose letters are gathered at once.
BLOCK = 10_000


class Repaired(NamedTuple):
    """``turns`` after the edits, and a ``report`` with one row per conversation."""

    turns: DataFrame
    report: DataFrame


def _merged(found: dict) -> tuple[int, tuple, dict]:
    """Add the ways that insert turns, and describe the tops by cost and audit relative to each other."""
    waiting = list(found)
    while waiting:
        top = waiting.pop()
        cost, audit, (edits, after) = found[top]
        for role in "ua":
            new = NEXT_TOP.get((top, role))
            way = (cost + INSERT, ("I", *audit), ((("I", role), *edits), after))
            if new and (new not in found or way[:2] < found[new][:2]):
                found[new] = way
                waiting.append(new)
    least = min(cost for cost, _, _ in found.values())
    ranks = {audit: n for n, audit in enumerate(sorted({audit for _, audit, _ in found.values()}))}
    tops = tuple(sorted((top, cost - least, ranks[audit]) for top, (cost, audit, _) in found.items()))
    return least, tops, {top: way for top, (_, _, way) in found.items()}


@lru_cache(maxsize=None)
def _read_turn(tops: tuple | None, letter: str) -> tuple[int, tuple, dict]:
    """The stack tops after one more turn to the left; None stands for the end of the conversation.

    Costs and audits of tops differ by little, so few sets of tops exist and
    almost every call is answered from the cache.
    """
    if tops is None:
        return _merged({"end": (0, (), ((), None))})
    found: dict = {}
    initial = letter.translate(PLAIN)
    extra = CUT_OFF if letter in TRUNCATED else 0
    for top, cost, rank in tops:
        ways = [("D", None, DELETE)]
        if letter not in DELETED:
            ways += [("K", initial, KEEP + extra), *(("R", role, REROLE + extra) for role in "ua" if role != initial)]
        for edit, role, price in ways:
            new = top if role is None else NEXT_TOP.get((top, role))
            way = (cost + price, (edit, rank), (((edit, role),), top))
            if new and (new not in found or way[:2] < found[new][:2]):
                found[new] = way
    return _merged(found)


def cheapest_edits(letters: str) -> tuple[int, list[tuple[tuple[str, str | None], ...]]]:
    """The least cost, and the edits at each turn and after the last one.

    An edit is its initial (keep, rerole, delete, insert) and a role's initial.
    Of equally cheap ways the one with the least initials in ASCII order is taken.
    """
    cost, tops, ways = _read_turn(None, "")
    path = [ways]
    for letter in reversed(letters):
        more, tops, ways = _read_turn(tops, letter)
        cost += more
        path.append(ways)
    more, _, top = min((c, rank, top) for top, c, rank in tops if top in COMPLETE)
    edits = []
    for ways in reversed(path):
        made, top = ways[top]
        edits.append(made)
    return cost + more, edits


def _edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for unnamed, conversation, blocks in zip(batch["unnamed"], batch["conversation"], batch["letters"]):
            letters = "".join(blocks)
            cost, edits = cheapest_edits(letters)
            roles = letters.translate(PLAIN)
            changes = [
                {"place": place, "step": step, "edit": edit, "role": ROLES.get(role)}
                for place, made in enumerate(edits)
                if made and (len(made) > 1 or made[0][0] != "K")
                for step, (edit, role) in enumerate(made)
            ]
            illegal = sum(a + b not in NEIGHBOURS for a, b in zip(roles, roles[1:]))
            audit = "".join(edit for made in edits for edit, _ in made)
            out.append((unnamed, conversation, illegal, cost, audit, changes))
        yield pd.DataFrame(out, columns=["unnamed", "conversation", "illegal", "cost", "audit", "changes"])


def _letter(faults: Column) -> Column:
    """A turn's letter from its role's initial and the letters of its first fault."""
    initial = F.substring("role", 1, 1)
    place = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(4)
    return F.substring(faults, place, F.lit(1))


def repair(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> Repaired:
    """Every conversation of ``turns`` edited at the least cost so that its roles are sound.

    ``turns`` of the result: ``conv_id, place, step, role, text, edit``, in
    order of place and step.  ``report``: ``conv_id, gaps`` (turn numbers
    missing between the first and the last), ``blank, duplicate, truncated``
    (turns by their first fault), ``illegal`` (neighbours whose roles may not
    follow each other), ``cost, audit`` (an initial for each edit).

    Turns are taken in order of turn number, NULL first, then role and text.
    Blank turns (NULL counts as blank) and turns that repeat an earlier role
    and text are deleted; a turn that doesn't end in ``.``, ``!`` or ``?``
    costs more unless deleted.  A NULL or unknown role is never kept.  NULL
    ids form one conversation.  Other columns are ignored.

    One sort spreads the turns over tasks, also those of a single long
    conversation.  What one task reads of a whole conversation is a letter
    for each turn, never its texts.
    """
    rows = turns.select(
        F.col(conv_col).isNull().alias("unnamed"),
        F.coalesce(F.col(conv_col).cast("long"), F.lit(0)).alias("conversation"),
        F.col(turn_col).cast("long").alias("turn"),
        F.col(role_col).alias("role"),
        F.col(text_col).alias("text"),
    )
    key = ["unnamed", "conversation"]
    order = [*key, F.col("turn").asc_nulls_first(), "role", F.substring("text", 1, 64), F.xxhash64("text")]
    placed = rank_sorted(rows.orderBy(*order), key, "place")
    said = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    facts = stored(
        placed.select(
            *key,
            "turn",
            "place",
            (said == "").alias("blank"),
            (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("cut_off"),
            F.md5(F.to_json(F.struct("role", "text"))).alias("content"),
            *[_letter(F.lit(kind)).alias(name) for name, kind in (("sound", INITIALS), ("truncated", TRUNCATED), ("deleted", DELETED))],
        ),
        "conversation_turns",
    )
    repeated = (
        facts.where("NOT blank").groupBy(*key, "content").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    again = ~F.col("blank") & F.coalesce(F.col("place") > F.col("first"), F.lit(False))
    judged = facts.join(repeated, [*key, "content"], "left").select(
        *key,
        "turn",
        "place",
        F.col("blank"),
        again.alias("again"),
        (~F.col("blank") & ~again & F.col("cut_off")).alias("cut_off"),
        F.when(F.col("blank") | again, F.col("deleted")).when(F.col("cut_off"), F.col("truncated")).otherwise(F.col("sound")).alias("letter"),
    )
    joined = lambda of, by: F.transform(F.array_sort(F.collect_list(F.struct(by, of))), lambda row: row[of])
    blocks = judged.groupBy(*key, F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.array_join(joined("letter", "place"), "").alias("letters"),
        *[F.sum(F.col(c).cast("long")).alias(c) for c in ("blank", "again", "cut_off")],
    )
    counts = blocks.groupBy(*key).agg(joined("letters", "block").alias("letters"), *[F.sum(c).alias(c) for c in ("blank", "again", "cut_off")])
    numbers = facts.groupBy(*key).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    )
    edited = stored(
        counts.select(*key, "letters").mapInPandas(
            _edit,
            "unnamed boolean, conversation long, illegal long, cost long, audit string, "
            "changes array<struct<place: long, step: int, edit: string, role: string>>",
        ),
        "conversation_edits",
    )
    named = F.when(~F.col("unnamed"), F.col("conversation")).alias("conv_id")
    report = (
        edited.drop("changes")
        .join(counts.drop("letters"), key)
        .join(numbers, key)
        .select(named, "gaps", "blank", F.col("again").alias("duplicate"), F.col("cut_off").alias("truncated"), "illegal", "cost", "audit")
    )
    changes = edited.select(*key, F.explode("changes").alias("change")).select(*key, "change.place", "change.step", "change.edit", F.col("change.role").alias("new_role"))
    edit = F.coalesce("edit", F.lit("K"))
    kept = placed.join(changes.where("edit <> 'I'"), [*key, "place"], "left").where(edit != "D").select(
        named,
        "place",
        F.coalesce("step", F.lit(0)).alias("step"),
        F.when(edit == "R", F.col("new_role")).otherwise(F.col("role")).alias("role"),
        "text",
        edit.alias("edit"),
    )
    added = changes.where("edit = 'I'").select(named, "place", "step", F.col("new_role").alias("role"), F.lit("").alias("text"), "edit")
    return Repaired(kept.unionByName(added), report)


def text_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of the ``role:text`` lines of every conversation of repaired ``turns``.

    The lines pass through the hash one after the other, so no conversation is held whole.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = state = None
        for batch in batches:
            done = []
            for unnamed, conversation, line in zip(batch["unnamed"], batch["conversation"], batch["line"]):
                key = (unnamed, conversation)
                if key == last:
                    state.update(b"\n")
                else:
                    if last is not None:
                        done.append((*last, state.hexdigest()))
                    last, state = key, sha256()
                state.update(line.encode())
            yield pd.DataFrame(done, columns=["unnamed", "conversation", "sha256"])
        if last is not None:
            yield pd.DataFrame([(*last, state.hexdigest())], columns=["unnamed", "conversation", "sha256"])

    lines = turns.select(
        F.col("conv_id").isNull().alias("unnamed"),
        F.coalesce("conv_id", F.lit(0)).alias("conversation"),
        "place",
        "step",
        F.concat("role", F.lit(":"), "text").alias("line"),
    )
    hashed = lines.repartition("unnamed", "conversation").sortWithinPartitions("unnamed", "conversation", "place", "step").select("unnamed", "conversation", "line")
    return hashed.mapInPandas(digest, "unnamed boolean, conversation long, sha256 string").select(
        F.when(~F.col("unnamed"), F.col("conversation")).alias("conv_id"), "sha256"
    )

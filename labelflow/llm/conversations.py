"""Repairs the structure of conversations, so that each is an optional system turn and user-assistant pairs.

The turns of a conversation are aligned with target strings of alternating
roles, one for each length that can still be the cheapest (Wagner and
Fischer's edit distance).  All targets end alike, so one matrix over "letters
still to come" serves every length.  A first, plain repair gives the cost to
beat, and only the band of the matrix that can stay within it is filled
(Ukkonen).  Among repairs of equal cost the one with the least audit wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labelflow.llm.batches import column

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
ROLES = ("user", "assistant")
LETTERS = "ua"
SPACES = " \t\n\x0b\x0c\r"
FOLLOWS = {"su", "ua", "au"}
OUT = 1 << 60  # more than any cost


class Turn(NamedTuple):
    """What the alignment needs to know of a turn: its role's first letter and its fault."""

    letter: str
    fault: str | None

    @property
    def dropped(self) -> bool:
        return self.fault in ("blank", "duplicate")

    @property
    def cost(self) -> int:
        return TRUNCATED_COST if self.fault == "truncated" else 0


def find_faults(turns: list[tuple[str, str]]) -> list[Turn]:
    """The first fault of each (role, text): ``blank``, ``duplicate`` of an earlier turn, ``truncated`` or none."""
    seen: set[tuple[str, str]] = set()
    found = []
    for turn in turns:
        role, text = turn
        words = text.strip(SPACES)
        fault = ("blank" if not words else "duplicate" if turn in seen
                 else None if words[-1] in ".!?" else "truncated")
        seen.add(turn)
        found.append(Turn(role[:1], fault))
    return found


def _plain_cost(turns: list[Turn]) -> int:
    """The cost of one repair made in a single pass; the best one can't be dearer."""
    cost = placed = 0
    opened = False
    for turn in turns:
        if turn.dropped:
            cost += DELETE_COST
            continue
        cost += turn.cost
        if turn.letter == "s" and not placed and not opened:
            opened = True
        elif turn.letter not in LETTERS or not turn.letter:
            cost += REROLE_COST
            placed += 1
        elif turn.letter == LETTERS[placed % 2]:
            placed += 1
        else:
            cost += INSERT_COST
            placed += 2
    missing = 2 if opened and not placed else placed % 2
    return cost + INSERT_COST * missing


class _Band:
    """Least costs to match the turns from ``i`` on with the last ``left`` letters of the alternating string."""

    def __init__(self, turns: list[Turn], limit: int):
        self.turns = turns
        n = len(turns)
        self.below = limit // DELETE_COST  # no more turns than this can be deleted,
        self.above = limit // INSERT_COST  # and no more inserted
        self.rows: list[list[int]] = [[]] * (n + 1)
        self.rows[n] = [INSERT_COST * left for left in range(self.above + 1)]
        for i in range(n - 1, -1, -1):
            row: list[int] = []
            self.rows[i] = row
            for left in range(self.first(i), n - i + self.above + 1):
                row.append(min(cost for _, cost in self.steps(i, left)))

    def first(self, i: int) -> int:
        return max(0, len(self.turns) - i - self.below)

    def cost(self, i: int, left: int) -> int:
        at = left - self.first(i)
        return self.rows[i][at] if 0 <= at < len(self.rows[i]) else OUT

    def steps(self, i: int, left: int) -> Iterator[tuple[str, int]]:
        """Every edit possible here, in the order of their letters, with the cost from here to the end."""
        inside = i < len(self.turns)
        if inside:
            yield DELETE, DELETE_COST + self.cost(i + 1, left)
        if left:
            yield INSERT, INSERT_COST + self.cost(i, left - 1)
            if inside and not (turn := self.turns[i]).dropped:
                after = turn.cost + self.cost(i + 1, left - 1)
                if turn.letter == LETTERS[left % 2]:  # an even number of letters starts with the user's
                    yield KEEP, after
                else:
                    yield REROLE, REROLE_COST + after

    def audit(self, i: int, left: int) -> str:
        """The least of the cheapest edit strings from here to the end."""
        made = []
        while i < len(self.turns) or left:
            best = self.cost(i, left)
            edit = next(edit for edit, cost in self.steps(i, left) if cost == best)
            made.append(edit)
            i += edit != INSERT
            left -= edit != DELETE
        return "".join(made)


def align(turns: list[Turn]) -> tuple[int, str]:
    """The least cost of a repair, and its edits as letters."""
    limit = _plain_cost(turns)
    band = _Band(turns, limit)
    longest = len(turns) + band.above
    starts = [(band.cost(0, left), "", 0, left) for left in range(0, longest + 1, 2)]
    # A system turn can only be kept, as the first one, and a pair must follow.
    starts += [(DELETE_COST * i + turn.cost + band.cost(i + 1, left), DELETE * i + KEEP, i + 1, left)
               for i, turn in enumerate(turns) if turn.letter == "s" and not turn.dropped and DELETE_COST * i <= limit
               for left in range(2, longest + 1, 2)]
    least = min(cost for cost, *_ in starts)
    return least, min(head + band.audit(i, left) for cost, head, i, left in starts if cost == least)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The (role, text) turns left by the edits of ``align``."""
    made: list[tuple[str, str]] = []
    rest = iter(turns)
    placed = 0
    for edit in audit:
        role, text = next(rest) if edit != INSERT else ("", "")
        if edit == DELETE:
            continue
        opening = edit == KEEP and role[:1] == "s"
        made.append((role if edit == KEEP else ROLES[placed % 2], text))
        placed += not opening
    return made


RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role:string,text:string>>")


def _repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    known = [n for n in numbers if n is not None]
    faults = find_faults(turns)
    names = [turn.fault for turn in faults]
    cost, audit = align(faults)
    return {
        "gaps": max(known) - min(known) + 1 - len(set(known)) if known else 0,
        **{fault: names.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a.letter + b.letter not in FOLLOWS for a, b in zip(faults, faults[1:], strict=False)),
        "cost": cost, "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)],
    }


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired turns.

    Turns go by number, those without one first, and by role and text where
    numbers are equal; null roles and texts count as one space.  ``gaps`` is
    how many numbers are missing between the least and the greatest,
    ``illegal`` how many neighbours can't follow each other.  Blank and
    repeated turns are deleted; others may be kept, given the other role or
    deleted, and empty turns inserted.  ``audit`` lists the edits (K keep, R
    rerole, D delete, I insert) in order.  A conversation comes back as one
    value, so its turns meet in one task.
    """
    part = F.struct(column(turn_col).cast("long").alias("turn"), F.coalesce(column(role_col), F.lit(" ")).alias("role"),
                    F.coalesce(column(text_col), F.lit(" ")).alias("text"))
    grouped = turns.groupBy(column(conv_col).alias(conv_col)).agg(F.sort_array(F.collect_list(part)).alias("turns"))
    made = StructType.fromDDL(RESULT)
    schema = StructType([grouped.schema[0], *made.fields])
    types = pa.struct([(name, pa.int64()) for name in made.names[:6]] + [
        ("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])

    def run(batches):
        for batch in batches:
            rows = pa.array([_repair([t["turn"] for t in turns], [(t["role"], t["text"]) for t in turns])
                             for turns in batch.column(1).to_pylist()], types)
            yield pa.RecordBatch.from_arrays([batch.column(0), *rows.flatten()], names=schema.names)

    return grouped.mapInArrow(run, schema)

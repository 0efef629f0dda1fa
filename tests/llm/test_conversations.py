"""Conversation repair against a search through all edits, on turns made up for the tests."""

import random
import re

from labelflow.llm.conversations import Turn, align, apply_edits, repair_conversations

GRAMMAR = re.compile("(s?(ua)+)?")


def search(turns, most_inserted):
    """The least cost and audit among all edits with at most so many insertions."""
    best = (10 ** 6, "")

    def go(i, inserted, cost, audit, roles):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and GRAMMAR.fullmatch(roles):
            best = min(best, (cost, audit))
        if inserted < most_inserted:
            for letter in "ua":
                go(i, inserted + 1, cost + 2, audit + "I", roles + letter)
        if i < len(turns):
            turn = turns[i]
            go(i + 1, inserted, cost + 3, audit + "D", roles)
            if turn.fault not in ("blank", "duplicate"):
                cut = turn.fault == "truncated"
                go(i + 1, inserted, cost + cut, audit + "K", roles + (turn.letter or "?"))
                for letter in "ua":
                    go(i + 1, inserted, cost + 2 + cut, audit + "R", roles + letter)

    go(0, 0, 0, "", "")
    return best


def test_alignment_is_the_cheapest_and_least():
    chance = random.Random(11)
    faults = [None, None, None, "blank", "duplicate", "truncated"]
    for _ in range(800):
        turns = [Turn(chance.choice(["s", "u", "a", "u", "a", "t", ""]), chance.choice(faults)) for _ in range(chance.randint(0, 5))]
        cost, audit = align(turns)
        assert (cost, audit) == search(turns, 3), turns
        roles = "".join(role[0] for role, _ in apply_edits([(t.letter, "") for t in turns], audit))
        assert GRAMMAR.fullmatch(roles)


def test_long_conversation():
    turns = [Turn("ua"[i % 2], None) for i in range(3000)]
    turns[1000] = Turn("u", "duplicate")
    assert align(turns) == (5, "K" * 1000 + "DI" + "K" * 1999)


def repaired(spark, rows):
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost string")
    return {r.conv_id: r for r in repair_conversations(table).collect()}


def test_faults_and_repairs(spark):
    found = repaired(spark, [
        (1, 0, "system", "Be kind.", ""), (1, 1, "user", "Hello?", ""), (1, 2, "assistant", "Hello!", ""),
        (2, 0, "user", "One.", ""), (2, 1, "user", "One.", ""), (2, 3, "assistant", "Two and", ""),
        (3, 5, "assistant", " \t\n", ""), (3, None, None, None, ""),
        (4, 1, "user", "B.", ""), (4, 1, "assistant", "A.", ""), (4, None, "assistant", "C.\n", "")])
    assert (found[1].cost, found[1].audit, found[1].gaps, found[1].illegal) == (0, "KKK", 0, 0)
    two = found[2]
    assert (two.gaps, two.duplicate, two.truncated, two.illegal, two.cost, two.audit) == (1, 1, 1, 1, 4, "KDK")
    assert [tuple(t) for t in two.repaired] == [("user", "One."), ("assistant", "Two and")]
    assert (found[3].blank, found[3].cost, found[3].audit, found[3].repaired, found[3].gaps) == (2, 6, "DD", [], 0)
    # No number first, then by role where numbers are equal.
    assert [t.text for t in found[4].repaired if t.text] in (["C.\n", "A.", "B."], ["A.", "B."], ["C.\n", "B."])


def test_empty_table(spark):
    assert repaired(spark, []) == {}

"""Conversation repair against a search through all edits. All turns here are made up for the tests."""

import random
import re

from tidemark.llm.conversations import repair_conversations

RIGHT = re.compile(r"(s?(ua)+)?")


def all_edits(turns):
    """Cheapest cost and, of the letters that reach it, the first in ASCII order, by trying out everything."""
    best = (10**9, "")
    seen = set()
    faults = []
    for role, text in turns:
        body = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    stack = [(0, 0, "", "")]
    while stack:
        i, cost, letters, roles = stack.pop()
        if cost > best[0]:
            continue
        if i == len(turns) and RIGHT.fullmatch(roles):
            best = min(best, (cost, letters))
        if len(roles) < len(turns) + 2 and cost + 3 <= 4 * len(turns):
            stack += [(i, cost + 3, letters + "I", roles + r) for r in "ua"]
        if i < len(turns):
            stack.append((i + 1, cost + 4, letters + "D", roles))
            if faults[i] not in ("blank", "duplicate"):
                more = 3 * (faults[i] == "truncated")
                stack.append((i + 1, cost + more, letters + "K", roles + turns[i][0][:1]))
                stack += [(i + 1, cost + 3 + more, letters + "R", roles + r) for r in "ua"]
    return best, faults


def edits(spark, rows, **options):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {}
    for r in repair_conversations(turns, **options).orderBy("conv_id", "block", "place").collect():
        found.setdefault(r["conv_id"], []).append(r)
    return found


def conversation(dice, n):
    texts = ["Hello there.", "Well", "Why?", " ", "So it is!", "no end", "Fine."]
    return [(dice.choice(["user", "assistant", "system", "user", "assistant", "tool"]), dice.choice(texts)) for _ in range(n)]


def test_edits_equal_exhaustive_search(spark):
    dice = random.Random(9)
    made = {i: conversation(dice, dice.randint(1, 5)) for i in range(150)}
    found = edits(spark, [(i, t, *turn) for i, turns in made.items() for t, turn in enumerate(turns)])
    for i, turns in made.items():
        (cost, letters), faults = all_edits(turns)
        assert "".join(r["edit"] for r in found[i]) == letters, turns
        assert [r["fault"] for r in found[i] if r["edit"] != "I"] == faults
        kept = [r for r in found[i] if r["edit"] != "D"]
        assert RIGHT.fullmatch("".join(r["role"][0] for r in kept))
        price = {"K": 0, "R": 3, "D": 4, "I": 3}
        assert cost == sum(price[r["edit"]] for r in found[i]) + 3 * sum(r["fault"] == "truncated" for r in kept)


def test_blocks_give_the_edits_of_the_whole(spark):
    dice = random.Random(2)
    rows = [(i, t, role, f"{text} {t // 3}{dice.choice(['', '.'])}") for i in (1, 2, None) for t, (role, text) in enumerate(conversation(dice, 400))]
    rows += [(3, 0, "user", "Short."), (3, 1, "assistant", "Yes.")]
    whole, blocks = edits(spark, rows), edits(spark, rows, block_turns=30)
    assert {i: [r[3:] for r in found] for i, found in whole.items()} == {i: [r[3:] for r in found] for i, found in blocks.items()}
    assert len({r["block"] for r in blocks[1]}) > 5


def test_odd_tables(spark):
    assert edits(spark, []) == {}
    rows = [(1, None, None, None), (1, 5, "user", "Yes."), (1, 5, "user", "Yes."), (None, 1, "assistant", "x" * 100_000)]
    found = edits(spark, rows)
    # Nulls come first; a repeated row is a duplicate.
    assert [(r["edit"], r["fault"]) for r in found[1]] == [("D", "blank"), ("K", None), ("D", "duplicate"), ("I", None)]
    assert [(r["edit"], r["role"]) for r in found[None]] == [("D", None)]

"""Conversation repair against a search through all edits. All turns are made up for the tests."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from feedkiln.llm import conversations as cv

SCHEMA = "conv_id long, turn long, role string, text string"


def faults(turns):
    """(role, fault) of ordered turns, straight from the definitions."""
    seen, found = set(), []
    for role, text in turns:
        last = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        found.append((role, "blank" if not last else "duplicate" if (role, text) in seen
                      else "truncated" if last not in ".!?" else "sound"))
        seen.add((role, text))
    return found


def cheapest(turns):
    """The least (cost, audit) over every way to edit the turns, inserting up to 3 at a place."""
    rows = faults(turns)

    @lru_cache(None)
    def best(i, roles, inserted):
        # Only the last role and whether there is any decide what may follow.
        options = []
        if inserted < 3:
            for role in "ua":
                if allowed(roles, role):
                    cost, audit = best(i, role, inserted + 1)
                    options.append((cost + 2, "I" + audit))
        if i == len(rows):
            return min([*options, *([(0, "")] if roles in ("", "a") else [])], default=(10 ** 9, ""))
        role, fault = rows[i]
        cost, audit = best(i + 1, roles, 0)
        options.append((cost + 3, "D" + audit))
        if fault in ("sound", "truncated"):
            more = fault == "truncated"
            for edit, price, new in (("K", 0, role[:1] or "-"), ("R", 2, "u"), ("R", 2, "a")):
                if allowed(roles, new):
                    cost, audit = best(i + 1, new, 0)
                    options.append((cost + price + more, edit + audit))
        return min(options)

    def allowed(last, role):
        return last + role in ("s", "u", "su", "ua", "au")

    return best(0, "", 0)


def rebuilt(turns, audit):
    """The lines that an audit leaves: inserted and changed roles follow from what stands before."""
    lines, last, i = [], "", 0
    for edit in audit:
        role = "assistant" if last == "u" else "user"
        text = ""
        if edit != "I":
            role, text = (turns[i][0] if edit == "K" else role), turns[i][1]
            i += 1
        if edit != "D":
            lines.append(f"{role}:{text}")
            last = role[:1]
    return lines


def test_solutions_equal_a_full_search(spark):
    chance = random.Random(5)
    texts = ["Yes.", "No!", "and then", " \t", "", "Why?", "Fine.", "so  "]
    talks = {i: [(chance.choice(["user", "assistant", "system", "tool", "", " "]), chance.choice(texts))
                 for _ in range(chance.randrange(1, 9))] for i in range(400)}
    rows = [(i, t, *turn) for i, turns in talks.items() for t, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    plan = cv.plan_repairs(turns)
    repaired = {r.conv_id: r.repaired_sha256 for r in cv.digests(cv.apply_repairs(turns, plan)).collect()}
    assert plan.count() == len(talks)
    for row in plan.collect():
        talk = talks[row.conv_id]
        assert (row.cost, row.audit) == cheapest(tuple(talk)), talk
        assert row.gaps == 0
        kinds = [fault for _, fault in faults(talk)]
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(kinds.count, ("blank", "duplicate", "truncated")))
        initials = [role[:1] for role, _ in talk]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        lines = rebuilt(talk, row.audit)
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None
        assert repaired.get(row.conv_id) == digest


def test_rules_change_no_solution():
    chance = random.Random(1)
    plain, paired = cv.Grammar(), cv.Grammar()
    for pair in ("ba", "cb", "ab", "ĀĀ", "ăă", "cn", "āa"):
        paired.add(pair)
    symbols = "".join(cv.SYMBOLS.values())
    for _ in range(500):
        talk = "".join(chance.choices("bcbcbcbc" + symbols, k=chance.randrange(30)))
        assert paired.solve(talk) == plain.solve(talk)


def test_very_long_conversation_among_short_ones(spark):
    long = [(1, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(30_001)]
    turns = spark.createDataFrame(long + [(2, 5, "user", "Hi."), (2, 9, "assistant", "Yes")], SCHEMA)
    plan = cv.plan_repairs(turns)
    found = {r.conv_id: r for r in plan.collect()}
    assert found[1].audit == "K" * 30_001 + "I" and found[1].cost == 2
    assert (found[2].audit, found[2].cost, found[2].gaps, found[2].truncated) == ("KK", 1, 3, 1)
    assert cv.apply_repairs(turns, plan).count() == 30_004


@pytest.mark.parametrize("rows, audit", [
    ([(1, None, None, None), (1, 1, "user", "A."), (1, 1, "user", "A."), (1, 2, "assistant", "B.")], "DKDK"),
    ([(None, 1, "user", "A."), (None, 2, "assistant", "B.")], "KK"),
    ([(1, 1, "system", "Only rules.")], "D")])
def test_nulls_and_repeated_rows(spark, rows, audit):
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", audit string, kind int")
    plan = cv.plan_repairs(turns)
    assert [r.audit for r in plan.collect()] == [audit]
    assert cv.apply_repairs(turns, plan).count() == len(audit.replace("D", ""))


def test_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    plan = cv.plan_repairs(turns)
    assert plan.isEmpty() and cv.digests(cv.apply_repairs(turns, plan)).isEmpty()

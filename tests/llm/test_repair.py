"""Conversation repair against a search of all edits; the conversations are made up."""

import hashlib
import itertools
import random
import re

import pytest

from clickflow.llm import repair

SOUND = re.compile(r"(s?(ua)+)?\Z")


def _plain(rows):
    """Faults, cost, edits and repaired lines by trying every sequence of edits."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))
    faults, seen = [], set()
    for _, role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    inserts = [x for n in range(3) for x in itertools.product(["user", "assistant"], repeat=n)]
    best = None

    def extend(i, cost, audit, lines):
        nonlocal best
        if best and cost > best[0]:
            return
        for more in inserts:
            now = (cost + 2 * len(more), audit + "I" * len(more), lines + [(r, "") for r in more])
            if i == len(rows):
                if SOUND.match("".join(r[:1] or " " for r, _ in now[2])):
                    best = min(best, now) if best else now
                continue
            _, role, text = rows[i]
            extend(i + 1, now[0] + 3, now[1] + "D", now[2])
            if faults[i] not in ("blank", "duplicate"):
                extra = faults[i] == "truncated"
                extend(i + 1, now[0] + extra, now[1] + "K", now[2] + [(role, text)])
                for other in ("user", "assistant"):
                    extend(i + 1, now[0] + extra + 2, now[1] + "R", now[2] + [(other, text)])

    extend(0, 0, "", [])
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in best[2]).encode()).hexdigest()
    return *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, best[0], best[1], digest


@pytest.fixture(scope="module")
def found(spark):
    pick = random.Random(5)
    roles, texts = ["user", "assistant", "system", "", "tool"], ["Yes.", "No", " \n", "", "Yes.", "What? \t", "é", "Why!"]
    made = {c: [(pick.choice([None, 0, 1, 1, 2, 5]), pick.choice(roles), pick.choice(texts)) for _ in range(c % 5)] for c in range(60)}
    rows = [(c, *row, "x") for c, turns in made.items() for row in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    return made, {r.conv_id: r for r in repair.structure(turns, ids).collect()}


def test_equals_search_of_all_edits(found):
    made, got = found
    assert len(got) == len(made)
    for conv, rows in made.items():
        assert tuple(got[conv])[2:] == _plain(rows), rows


def test_gaps(found):
    made, got = found
    for conv, rows in made.items():
        turns = {t for t, _, _ in rows if t is not None}
        assert got[conv].gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)


def test_long_conversation_is_worked_out_in_blocks():
    pick = random.Random(1)
    codes = bytes(4 * pick.randrange(4) + pick.randrange(4) for _ in range(5000))
    costs = repair._END
    for code in reversed(codes):
        costs = repair._before(code, costs)
    spent, at, i = 0, 0, 0
    for edit, to in repair.cheapest_edits(codes):
        spent += repair._COST[edit]
        if edit != "Insert":
            spent += codes[i] & 3 == 3 and edit != "Delete"
            i += 1
        assert edit == "Delete" or to in (1, repair._NEXT[at])
        at = to
    assert (i, spent) == (5000, costs[0])
    assert at in (0, 3)


def test_edits_carry_texts_and_old_roles(spark):
    rows = [(1, 0, "assistant", "Hello."), (1, 1, "assistant", "There.")]
    edits = repair.repaired(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("place").collect()
    assert [(e.edit, e.old_role, e.role, e.text) for e in edits] == [("Rerole", "assistant", "user", "Hello."), ("Keep", "assistant", "assistant", "There.")]


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.structure(none, none).collect() == []

"""Repairs against a search through all edits of made-up conversations."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from convoy.llm import conversation_repair as cr

COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}


def plain_repair(rows):
    """The cheapest audit, least in ASCII order, of (turn, role, text) rows in order, with all that is told of them."""
    seen, faults = set(), []
    for _, role, text in rows:
        body = re.sub("[ \t-\r]+$", "", text or "")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    best = {("", 0): (0, "", ())}  # roles' state and row: cost, audit, repaired rows

    def better(state, row, found):
        if (state, row) not in best or found[:2] < best[state, row][:2]:
            best[state, row] = found
            return True
        return False

    after = {"": "user", "system": "user", "user": "assistant", "assistant": "user"}
    # Costs first: a least audit is only compared among equals, so this runs until nothing changes.
    changed = True
    while changed:
        changed = False
        for (state, row), (cost, audit, kept) in list(best.items()):
            turn = after[state]
            changed |= better(turn, row, (cost + 5, audit + "I", (*kept, f"{turn}:"))) if len(audit) < 3 * len(rows) + 3 else False
            if row < len(rows):
                _, role, text = rows[row]
                changed |= better(state, row + 1, (cost + 2, audit + "D", kept))
                if faults[row] not in ("blank", "duplicate"):
                    extra = 5 if faults[row] else 0
                    if role == turn or role == "system" and not state:
                        changed |= better(role, row + 1, (cost + extra, audit + "K", (*kept, f"{role}:{text}")))
                    changed |= better(turn, row + 1, (cost + extra + 1, audit + "R", (*kept, f"{turn}:{text}")))
    cost, audit, kept = min(best[s, len(rows)] for s in ("", "assistant") if (s, len(rows)) in best)
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [(a or "")[:1] + (b or "")[:1] for (_, a, _), (_, b, _) in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in cr.FAULTS),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())


def made_up(rng, conv, n):
    """Turns made up for the test, with all kinds of faults."""
    return [(conv, rng.choice([t, t, t, t + 1, None]) if rng.random() < 0.2 else t, rng.choice([["user", "assistant"][t % 2]] * 6 + ["system", "user", "tool", None]),
             rng.choice(["Yes.", "No!", f"So {t}?", f"It is {t}.", f"It was {t}. ", "cut off", "", " \n", None])) for t in range(n)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_repairs_match_search(spark, partitions):
    rng = random.Random(partitions)
    rows = [r for conv in range(150) for r in made_up(rng, conv or None, rng.randrange(1, 12))] + made_up(rng, 900, 300)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, step string")
        repaired = cr.repair(df)
        got = {r[0]: tuple(r)[1:] for r in cr.audits(repaired).collect()}
        if partitions > 1:
            assert repaired.where("conv_id = 900").select("segment").distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    convs = defaultdict(list)
    for conv, *row in rows:
        convs[conv].append(tuple(row))
    assert got.keys() == convs.keys()
    for conv, found in convs.items():
        found.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", hashlib.md5((r[2] or "").encode()).hexdigest()))
        assert got[conv] == plain_repair(found), found


def test_empty_table(spark):
    assert cr.audits(cr.repair(spark.createDataFrame([], "conv_id string, turn int, role string, text string"))).count() == 0

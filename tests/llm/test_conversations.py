"""Conversation repair against a trial of all edits; all turns are made up here."""

import random
import re
from itertools import product

from refrain.llm import conversations


def all_repairs(turns):
    """Cost, audit and turns of every list of edits that leaves a well-formed conversation."""
    faults, seen = [], set()
    for role, text in turns:
        said = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    inserts = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
    for gaps in product(inserts, repeat=len(turns) + 1):
        if sum(map(len, gaps)) > 3:
            continue
        for edits in product(["K", "D", "user", "assistant"], repeat=len(turns)):
            cost, audit, out = 0, "", []
            for k, added in enumerate(gaps):
                cost, audit, out = cost + 3 * len(added), audit + "I" * len(added), out + [(r, "") for r in added]
                if k == len(turns):
                    break
                edit, (role, text) = edits[k], turns[k]
                if edit == "D":
                    cost, audit = cost + 4, audit + "D"
                    continue
                if faults[k] in ("blank", "duplicate"):
                    cost = 10**6
                cost += 3 * (edit != "K") + 3 * (faults[k] == "truncated")
                audit += "K" if edit == "K" else "R"
                out.append((role if edit == "K" else edit, text))
            if cost < 10**6 and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)):
                yield cost, audit, out


def test_repair_is_the_cheapest_of_all(spark):
    rnd = random.Random(6)
    texts = ["Fine.", "Fine.", "Well!", "cut off", " ", "", "So?"]
    cases = {k: [(rnd.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rnd.choice(texts)) for _ in range(k % 4 + 1)]
             for k in range(48)}
    rows = [(k, n, r, t, 1, "x") for k, turns in cases.items() for n, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "talk long, turn long, role string, text string, cost int, audit string").repartition(5)
    got = {r.talk: r for r in conversations.repair_conversations(turns, "talk").collect()}
    assert got.keys() == cases.keys()
    for k, case in cases.items():
        cost, audit, out = min(all_repairs(case))
        assert (got[k].cost, got[k].audit, [tuple(x) for x in got[k].repaired]) == (cost, audit, out), case


def test_faults_nulls_and_gaps(spark):
    rows = [(1, 7, "user", "Hi."), (1, 9, "assistant", "Hi."), (1, 9, "assistant", "Hi."), (1, 12, "assistant", "and then"),
            (1, None, None, None), (2, None, "user", None), (None, 3, "user", "Well.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r[1:6] for r in conversations.repair_conversations(turns).collect()}
    assert got == {1: (3, 1, 1, 1, 3), 2: (0, 1, 0, 0, 0), None: (0, 0, 0, 0, 0)}
    assert conversations.repair_conversations(turns.limit(0)).collect() == []


def test_long_conversation_and_equal_hashes(monkeypatch, spark):
    monkeypatch.setattr(conversations, "_MODULUS", 3)  # nearly all hashes collide
    repair, plain = conversations.Repair(), ""
    for k in range(3000):
        repair.add(["user", "assistant"][k % 2], f"Turn {k}.")
    assert repair.result()["audit"] == "K" * 3000
    test_repair_is_the_cheapest_of_all(spark)


def test_order_of_audits():
    audits, rnd = conversations.Audits(), random.Random(2)
    known = {"": 0}
    for _ in range(400):
        start = rnd.choice(list(known))
        edit = rnd.choice("DIKR")
        known[start + edit] = audits.add(known[start], edit)
    names = rnd.sample(list(known), 60)
    assert all(audits.text(known[a]) == a for a in names)
    assert all(audits.less(known[a], known[b]) == (a < b) for a in names for b in names)

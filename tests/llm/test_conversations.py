"""Repairs of conversations against a search over all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

import pytest

from velocam.llm.conversations import plan_repairs, repair_report, repaired_turns, solve

SOUND = re.compile("(s?(ua)+)?")
COLUMNS = "conv_id long, turn long, role string, text string"


def search(signature: str) -> tuple[int, str]:
    """The cheapest edits by trying them in order of cost and letters."""
    heap = [(0, "", "", 0)]
    while True:
        cost, edits, roles, at = heapq.heappop(heap)
        if at == len(signature) and SOUND.fullmatch(roles):
            return cost, edits
        if len(edits) > 2 * len(signature) + 2:
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 2, edits + "I", roles + role, at))
        if at < len(signature):
            sign = signature[at]
            heapq.heappush(heap, (cost + 3, edits + "D", roles, at + 1))
            if sign != "-":
                more = int(sign.isupper())
                heapq.heappush(heap, (cost + more, edits + "K", roles + sign.lower(), at + 1))
                for role in "ua":
                    heapq.heappush(heap, (cost + 2 + more, edits + "R", roles + role, at + 1))


def test_costs_and_edits_match_a_search():
    signatures = ["".join(s) for n in range(4) for s in itertools.product("suao-UA", repeat=n)]
    signatures.sort(key=lambda s: s[::-1])
    solved = dict(zip(signatures, solve(signatures), strict=True))
    for signature in random.Random(3).sample(signatures, 120):
        assert solved[signature] == search(signature), signature


def test_a_conversation_is_repaired(spark):
    rows = [
        (1, None, "system", "Be kind."),
        (1, 0, "user", "Hello?"),
        (1, 0, "user", "Hello?"),
        (1, 2, "assistant", "Hi"),
        (1, 3, "user", " \n"),
        (1, 5, "user", "Bye."),
        (2, 0, "assistant", "Yes! \t"),
    ]
    turns = spark.createDataFrame(rows, COLUMNS)
    plans = plan_repairs(turns)
    got = {r.conv_id: r for r in plans.collect()}
    # Turns 1 and 4 are missing. The system turn comes first, and one of two equal turns goes.
    assert tuple(got[1]) == (1, 2, 1, 1, 1, 2, "su-A-u", 9, "KKDKDKI")
    assert tuple(got[2]) == (2, 0, 0, 0, 0, 0, "a", 2, "IK")
    repaired = [(r.conv_id, r.place, r.role, r.text, r.edit) for r in repaired_turns(turns, plans).collect()]
    assert sorted(repaired) == [
        (1, 0, "system", "Be kind.", "K"),
        (1, 1, "user", "Hello?", "K"),
        (1, 2, "assistant", "Hi", "K"),
        (1, 3, "user", "Bye.", "K"),
        (1, 4, "assistant", "", "I"),
        (2, 0, "user", "", "I"),
        (2, 1, "assistant", "Yes! \t", "K"),
    ]
    ids = spark.createDataFrame([(1,), (2,), (2,), (3,)], "conv_id long")
    report = {r.conv_id: r for r in repair_report(turns, ids).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert report[1].repaired_sha256 == digest("system:Be kind.\nuser:Hello?\nassistant:Hi\nuser:Bye.\nassistant:")
    assert report[2].repaired_sha256 == digest("user:\nassistant:Yes! \t")
    assert tuple(report[3]) == (3, 0, 0, 0, 0, 0, 0, "", digest(""))


def test_repaired_roles_are_sound_and_costs_add_up(spark):
    choose = random.Random(8)
    roles = ["system", "user", "assistant", None, "", "User"]
    texts = ["One.", "Two", " ", None, "Three!", "Four?"]
    rows = [(c, t, choose.choice(roles), choose.choice(texts) and choose.choice(texts)) for c in range(60) for t in range(choose.randrange(1, 12))]
    turns = spark.createDataFrame(rows, COLUMNS)
    plans = plan_repairs(turns).collect()
    assert len(plans) == 60
    found: dict[int, list] = {}
    for r in repaired_turns(turns, spark.createDataFrame(plans)).collect():
        found.setdefault(r.conv_id, []).append(r)
    for plan in plans:
        kept = sorted(found.get(plan.conv_id, []), key=lambda r: r.place)
        assert SOUND.fullmatch("".join(r.role[0] for r in kept))
        assert "".join(r.edit for r in kept) == plan.audit.replace("D", "")
        broken = sum(r.edit != "I" and r.text.strip()[-1] not in ".!?" for r in kept)
        assert plan.cost == broken + sum({"K": 0, "R": 2, "D": 3, "I": 2}[e] for e in plan.audit)


def test_a_very_long_conversation(spark):
    turns = spark.range(50_000).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, '.') AS text")
    row = plan_repairs(turns.where("turn <> 31000")).first()
    assert (row.gaps, row.cost, row.illegal) == (1, 2, 1)
    assert row.audit.count("I") == 1 and len(row.audit) == 50_000


@pytest.mark.parametrize("key", ["long", "string"])
def test_extra_columns_and_empty_tables(spark, key):
    turns = spark.createDataFrame([(1, 0, "user", "Hm.", "x", 1)], "conv_id int, turn long, role string, text string, audit string, place int")
    turns = turns.withColumn("conv_id", turns["conv_id"].cast(key))
    assert repair_report(turns, turns).first().audit == "KI"
    assert repair_report(turns.limit(0), turns.limit(0)).count() == 0
    assert repair_report(turns.limit(0), turns).first().cost == 0

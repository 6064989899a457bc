"""Conversation repair against a search through all edits, on turns made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

from stationflow.llm import conversations

COSTS = {"K": 0, "R": 3, "D": 4}


def _all_edits(turns):
    """The cheapest edits found by trying every string of them."""
    found = []
    for inserted in itertools.product(range(3), repeat=len(turns) + 1):
        if sum(inserted) > 3:
            continue
        for edits in itertools.product("KRD", repeat=len(turns)):
            if any(edit != "D" and fault in ("blank", "duplicate") for edit, (_, fault) in zip(edits, turns)):
                continue
            cost = 3 * sum(inserted) + sum(COSTS[e] + 3 * (e != "D" and fault == "truncated") for e, (_, fault) in zip(edits, turns))
            audit, roles = "I" * inserted[0], ["[ua]"] * inserted[0]
            for edit, (role, _), more in zip(edits, turns, inserted[1:]):
                audit += edit + "I" * more
                roles += ([] if edit == "D" else [role] if edit == "K" else ["[ua]"]) + ["[ua]"] * more
            free = [("ua" if role == "[ua]" else role) for role in roles]
            if any(re.fullmatch("(s?(ua)+)?", "".join(choice)) for choice in itertools.product(*free)):
                found.append((cost, audit))
    return min(found)


def test_edits_are_the_cheapest_and_the_first_of_equals(monkeypatch):
    rng = random.Random(1)
    for _ in range(150):
        monkeypatch.setattr(conversations, "BLOCK", rng.choice([1, 2, 128]))
        turns = [(rng.choice("ssuaua "), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randrange(5))]
        assert conversations.best_edits(turns) == _all_edits(turns)


def test_blocks_do_not_change_the_edits_of_a_long_conversation(monkeypatch):
    rng = random.Random(4)
    turns = [(rng.choice("uuaas"), rng.choice(["", "", "truncated", "blank"])) for _ in range(150)]
    monkeypatch.setattr(conversations, "BLOCK", 1000)
    whole = conversations.best_edits(turns)
    monkeypatch.setattr(conversations, "BLOCK", 7)
    assert conversations.best_edits(turns) == whole


def test_reports_on_made_up_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),
        (2, 0, "user", "Hello!"), (2, 0, "user", "Hello!"), (2, 4, "assistant", "Well, it"), (2, None, "user", " \n"),
        (3, None, None, None), (None, 1, "user", "Alone?"), (None, 2, "tool", "x.\t"),
        *[(4, turn, ("assistant", "user")[turn % 2], f"Turn {turn}.") for turn in range(1, 801)],
    ]
    turns = spark.createDataFrame([(*row, "x") for row in rows], "conv_id bigint, turn bigint, role string, text string, cost string")
    got = {r.conv_id: r for r in conversations.repair_conversations(turns.repartition(3)).collect()}
    short = {key: tuple(r)[1:8] for key, r in got.items()}
    assert short == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 1, 1, 1, 2, 11, "DKDK"), 3: (0, 1, 0, 0, 0, 4, "D"),
                     None: (0, 0, 0, 0, 1, 3, "KR"), 4: (0, 0, 0, 0, 0, 0, "K" * 800)}
    assert [tuple(t) for t in got[2].repaired] == [("user", "Hello!"), ("assistant", "Well, it")]
    assert [tuple(t) for t in got[None].repaired] == [("user", "Alone?"), ("assistant", "x.\t")]
    assert conversations.repair_conversations(turns.limit(0)).collect() == []

"""Conversation repair against trying every edit of every turn."""

from __future__ import annotations

import random
import re
from functools import lru_cache

import pytest

from cargoline.llm import conversation_repair as repair

PATTERN = re.compile("(s?(ua)+)?")


def cheapest(roles: str, faults: str) -> tuple[int, str, str]:
    """Cost, edits and resulting roles, by trying all edits of one turn after the other."""
    @lru_cache(maxsize=None)
    def best(i: int, out: str, inserts: int) -> tuple[int, str, str]:
        found = []
        if PATTERN.fullmatch(out) and i == len(roles):
            found.append((0, "", ""))
        tail = out[-1:]
        after = {"": "su", "s": "u", "u": "a", "a": "u"}[tail]
        if i < len(roles):
            options = [("D", 2, "")]
            if faults[i] in ".t":
                extra = 5 * (faults[i] == "t")
                options += [("K", extra, roles[i])] * (roles[i] in after)
                options += [("R", 1 + extra, r) for r in "ua" if r in after]
            for letter, cost, role in options:
                rest = best(i + 1, out + role, 0)
                found.append((cost + rest[0], letter + rest[1], role + rest[2]))
        if inserts < 2:
            for role in "ua":
                if role in after:
                    rest = best(i, out + role, inserts + 1)
                    found.append((5 + rest[0], "I" + rest[1], role + rest[2]))
        return min(found) if found else (10**9, "", "")

    return best(0, "", 0)


def made_up(rng: random.Random, most: int) -> tuple[str, str]:
    n = rng.randint(0, most)
    return "".join(rng.choices("sua-", [1, 5, 5, 1], k=n)), "".join(rng.choices(".tbd", [12, 2, 1, 1], k=n))


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(3)
    for _ in range(1000):
        roles, faults = made_up(rng, 7)
        cost, letters, result = cheapest(roles, faults)
        matrix = repair.piece_matrix(roles, faults)
        assert repair.costs_after([matrix])[0][0] == cost
        assert repair.edits(roles, faults, repair.END, 0, True)[0] == letters, (roles, faults)
        left = repair.resulting_turns(letters, roles, 0)
        assert "".join(roles[t["place"]] if t["role"] is None else t["role"][0] for t in left) == result


def test_pieces_join_to_the_whole():
    rng = random.Random(4)
    for _ in range(300):
        roles, faults = made_up(rng, 60)
        cuts = sorted(rng.choices(range(len(roles) + 1), k=3))
        parts = [(roles[a:b], faults[a:b]) for a, b in zip([0, *cuts], [*cuts, len(roles)])]
        costs = repair.costs_after([repair.piece_matrix(*part) for part in parts])
        state, letters = 0, ""
        for i, part in enumerate(parts):
            found, state = repair.edits(*part, costs[i + 1], state, i == len(parts) - 1)
            letters += found
        assert letters == repair.edits(roles, faults, repair.END, 0, True)[0]


# Turns made up for the test.
TURNS = [
    ("a", 0, "system", "Be kind."), ("a", 1, "user", "Hello?"), ("a", 2, "assistant", "Yes."), ("a", 5, "user", "Hello?"), ("a", 6, "user", "And"),
    ("b", None, "assistant", "What?"), ("b", 3, None, "Who."), ("b", 3, "user", None), ("c", None, "user", " "), (None, 1, "user", "Alone."),
    ("d", 1, "assistant", "Same."), ("d", 1, "assistant", "Same."), ("e", 1, "user", "Ask."), ("e", 2, "assistant", "Answer!\n"),
]


@pytest.mark.parametrize("bits", [0, 1, 12])
def test_audits_and_repaired_turns(spark, monkeypatch, bits):
    monkeypatch.setattr(repair, "PIECE_BITS", bits)
    rng = random.Random(bits)
    long = [("long", i, rng.choice(["user", "assistant", "system"]), f"Turn {rng.randint(0, 50)}" + rng.choice(["", ".", "!", "?"])) for i in range(300)]
    turns = spark.createDataFrame(TURNS + long, "conv_id string, turn long, role string, text string").selectExpr("*", "'x' as place").repartition(3)
    audits, repaired = repair.repair_conversations(turns)
    rows = {r["conv_id"]: r for r in audits.collect()}
    left = {}
    for r in sorted(repaired.collect(), key=lambda r: (r["place"], r["step"])):
        left.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    by_id = {}
    for id, turn, role, text in TURNS + long:
        by_id.setdefault(id, []).append((-1 if turn is None else turn, role or "", text or ""))
    assert rows.keys() == by_id.keys()
    for id, turns in by_id.items():
        turns.sort()
        seen, faults = set(), ""
        for _, role, text in turns:
            shown = text.strip()
            faults += "b" if not shown else "d" if (role, text) in seen else "." if shown[-1] in ".!?" else "t"
            seen.add((role, text))
        roles = "".join(role[:1] or "-" for _, role, _ in turns)
        numbers = {turn for turn, _, _ in turns if turn >= 0}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        row = rows[id]
        assert row[1:6] == (gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal), id
        if len(roles) < 8:
            assert (row["cost"], row["audit"]) == cheapest(roles, faults)[:2]
        assert row["audit"] == repair.edits(roles, faults, repair.END, 0, True)[0]
        done, at = [], 0
        for letter in row["audit"]:
            if letter == "I":
                done.append("")
            else:
                done += [turns[at][2]] * (letter != "D")
                at += 1
        assert [text for _, text in left.get(id, [])] == done
        assert PATTERN.fullmatch("".join(role[0] for role, _ in left.get(id, [])))


def test_no_turns(spark):
    audits, repaired = repair.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert audits.count() == repaired.count() == 0

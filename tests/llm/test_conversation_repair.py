"""Repairs are the cheapest and, among those, the ASCII-least; checked against a search that keeps every way."""

import hashlib
import random
import re
from collections import Counter

import pytest

from rentwise.llm import conversation_repair
from rentwise.llm.conversation_repair import repair_conversations, conversation_digests

INITIALS = re.compile(r"(s?(ua)+)?")


def least_repair(turns: list[tuple[str, str]]) -> tuple:
    """Cost, audit and repaired turns by trying all edits; what is kept must be the start of a legal conversation."""
    seen, ways = set(), {"": (0, "", ())}

    def better(options, way):
        state = "".join(role[0] for role, _ in way[2])[-1:]
        options[state] = min(options.get(state, way), way)

    for role, text in [*turns, (None, None)]:
        options = {}
        layer = list(ways.values())
        for _ in range(3):  # up to two turns inserted
            for cost, audit, kept in layer:
                if role is None:
                    if INITIALS.fullmatch("".join(r[0] for r, _ in kept)):
                        better(options, (cost, audit, kept))
                    continue
                better(options, (cost + 4, audit + "D", kept))
                if text.strip(" \t\n\x0b\x0c\r") and (role, text) not in seen:
                    left = cost + 3 * (text.rstrip(" \t\n\x0b\x0c\r")[-1] not in ".!?")
                    for new, more, letter in ((role, 0, "K"), ("user", 3, "R"), ("assistant", 3, "R")):
                        if new and legal(kept, new):
                            better(options, (left + more, audit + letter, (*kept, (new, text))))
            layer = [(cost + 3, audit + "I", (*kept, (new, ""))) for cost, audit, kept in layer for new in ("user", "assistant") if legal(kept, new)]
        seen.add((role, text))
        ways = options
    return min(ways.values())


def legal(kept, new) -> bool:
    last = kept[-1][0][0] if kept else ""
    return last + new[0] in {"s", "u", "su", "ua", "au"}


def conversation(rng: random.Random, length: int) -> list:
    """Made-up turns with every kind of fault."""
    texts = ["Yes.", "Why?", "Because", "", " \n", "Go on!  ", "no end  ", "Yes."]
    return [(rng.choice([None, *range(12)]) if rng.random() < 0.1 else n, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
             rng.choice(texts) if rng.random() < 0.6 else f"Text {rng.randrange(99)}.") for n in range(length)]


@pytest.mark.parametrize("size", [4096, 3])
def test_repairs_equal_an_exhaustive_search(spark, monkeypatch, size):
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", size)
    rng = random.Random(size)
    talks = {number: conversation(rng, rng.randrange(1, 14)) for number in range(150)}
    talks[7] = [(0, "user", "Same.")] * 40 + [(1, "assistant", "Same.")]
    talks[None] = [(None, "system", "Rule.")]
    rows = [(number, *turn) for number, turns in talks.items() for turn in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    audits, repaired = repair_conversations(frame)
    audits = {row.conv_id: row for row in audits.collect()}
    digests = {row.conv_id: row.repaired_sha256 for row in conversation_digests(repaired).collect()}
    lines = {}
    for row in sorted(repaired.collect(), key=lambda row: (row.block, row.place)):
        lines.setdefault(row.conv_id, []).append((row.role, row.text))
    assert audits.keys() == talks.keys() and digests.keys() == lines.keys()
    for number, turns in talks.items():
        ordered = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        cost, audit, kept = least_repair([t[1:] for t in ordered])
        row = audits[number]
        assert (row.cost, row.audit, tuple(lines.get(number, ()))) == (cost, audit, kept), (number, ordered)
        assert not kept or digests[number] == hashlib.sha256("\n".join(":".join(t) for t in kept).encode()).hexdigest()
        seen, faults = set(), Counter()
        for _, role, text in ordered:
            end = text.rstrip(" \t\n\x0b\x0c\r")
            faults["blank" if not end else "duplicate" if (role, text) in seen else "sound" if end[-1] in ".!?" else "truncated"] += 1
            seen.add((role, text))
        assert (row.blank, row.duplicate, row.truncated) == (faults["blank"], faults["duplicate"], faults["truncated"])
        initials = [t[1][:1] for t in ordered]
        assert row.illegal == sum(a + b not in {"su", "ua", "au"} for a, b in zip(initials, initials[1:]))
        known = {t[0] for t in turns} - {None}
        assert row.gaps == (max(known) - min(known) + 1 - len(known) if known else 0)


def test_nulls_and_no_rows(spark):
    frame = spark.createDataFrame([(1, 0, None, None), (1, 1, None, "x.")], "conv_id long, turn int, role string, text string")
    audits, repaired = repair_conversations(frame)
    assert [(r.blank, r.cost, r.audit) for r in audits.collect()] == [(1, 8, "DD")] and repaired.count() == 0
    audits, repaired = repair_conversations(frame.limit(0))
    assert audits.count() == repaired.count() == conversation_digests(repaired).count() == 0

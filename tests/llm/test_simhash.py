import random
from itertools import combinations

import pytest
import xxhash

from rentwise.llm import simhash
from rentwise.llm.common import connected_components
from rentwise.llm.simhash import fingerprint_of, simhash_groups
from tests.llm.util import smallest_reachable


def plain_fingerprint(text, size=3):
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in (text or "").split()]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one TWO", "ÉTÉ Été the the the the", "a b c d " * 40])
def test_fingerprint_equals_plain_count(text):
    assert fingerprint_of(text, 3) == plain_fingerprint(text)


@pytest.mark.parametrize("block_rows", [simhash.BLOCK_ROWS, 5])
def test_groups_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", block_rows)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(40):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(60, 200))]
        for _ in range(rng.randint(1, 12)):  # copies with a few words changed
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += ["", None, "x", "x", " "]
    ids = rng.sample(range(10_000), len(texts))
    rows = [(i, t, "clash", -1) for i, t in zip(ids, texts)]
    found = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id int"), 3, 3)
    prints = {i: plain_fingerprint(t) for i, t in zip(ids, texts)}
    near = [(a, b) for a, b in combinations(ids, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = smallest_reachable(ids, near)
    assert len(near) > 50
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in found.collect()} == \
        {i: (prints[i], expected[i]) for i in ids}


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string"), 3, 3).collect() == []


def test_components_of_chain_star_and_repeats(spark):
    rng = random.Random(5)
    order = rng.sample(range(1000), 300)
    edges = list(zip(order, order[1:])) + [(5000, i) for i in range(2000, 2300)] + [(order[0], order[0]), (2001, 5000)]
    expected = smallest_reachable({x for e in edges if e[0] != e[1] for x in e}, edges)
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert dict(found) == expected and len(found) == len(expected)

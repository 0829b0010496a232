import random

import pytest

from rentwise.llm.decontamination import common_subsequence, contaminated_documents


def plain_subsequence(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        row = [0, *row]
        new = [0]
        for j, y in enumerate(b, 1):
            new.append(row[j] + 1 if x == y else max(new[-1], row[j + 1]))
        row = new
    return row[-1]


@pytest.mark.parametrize("seed", range(30))
def test_common_subsequence_equals_plain_table(seed):
    rng = random.Random(seed)
    a, b = ([rng.choice("abcdef") for _ in range(rng.randint(0, 80))] for _ in range(2))
    assert common_subsequence(a, b) == plain_subsequence(a, b)


def test_copies_and_paraphrases_are_found(spark):
    """Texts made up for the test: every item is hidden whole in one document and reworded in another."""
    rng = random.Random(6)
    words = ["".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(2, 4))) for _ in range(3000)]

    def some(n):
        return [rng.choice(words) for _ in range(n)]

    items = [(i, some(rng.randint(15, 130))) for i in range(30)]
    rows, expected = [(i, " ".join(some(rng.randint(1, 400)))) for i in range(1000, 1400)], set()
    for i, item in items:
        reworded = [w if k % 4 or k >= len(item) - 8 else rng.choice(words) for k, w in enumerate(item)]
        for doc, text in ((i, item), (100 + i, reworded)):
            rows.append((doc, " ".join(some(rng.randint(0, 300)) + text + some(rng.randint(0, 300))).capitalize()))
            expected.add((doc, i))
    rows += [(1, "repeated row"), (5000, None), (5001, ""), (5002, "?!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS ids", "1 AS item_id", "2 AS doc")
    benchmark = spark.createDataFrame([*((i, " ".join(w)) for i, w in items), (900, None), (901, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated_documents(docs, benchmark).collect()}
    assert found <= expected and len(found) >= 0.95 * len(expected)
    assert all((i, i) in found for i, _ in items)


def test_quoted_halves_and_changed_ends_are_found(spark):
    """Texts made up for the test: of every item, one document quotes a half, and one rewords a quarter and all last words."""
    rng = random.Random(7)
    words = ["".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(2, 4))) for _ in range(3000)]

    def some(n):
        return [rng.choice(words) for _ in range(n)]

    items = [(i, some(rng.randint(30, 130))) for i in range(30)]
    rows, expected = [(i, " ".join(some(rng.randint(1, 400)))) for i in range(1000, 1400)], set()
    for i, item in items:
        half = item[:len(item) // 2] if i % 2 else item[len(item) // 2:]
        reworded = [w if k % 4 and k < len(item) - 8 else rng.choice(words) for k, w in enumerate(item)]
        for doc, text in ((i, half), (100 + i, reworded)):
            rows.append((doc, " ".join(some(rng.randint(0, 300)) + text + some(rng.randint(0, 300)))))
            expected.add((doc, i))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated_documents(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert found <= expected and len(found) >= 0.95 * len(expected), (sorted(expected - found), sorted(found - expected))


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "what is the answer to this question")], "item_id long, text string")
    assert contaminated_documents(docs, one).collect() == []
    assert contaminated_documents(one.toDF("doc_id", "text"), items).collect() == []
    assert [r.shared for r in contaminated_documents(one.toDF("doc_id", "text"), one).collect()] == [1.0]

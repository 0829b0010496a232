import base64
import math
import random
from collections import Counter

import numpy as np

from rentwise.llm import entropy_difference as entropy
from rentwise.llm import quality_model
from rentwise.llm.entropy_difference import entropy_difference
from rentwise.llm.quality_model import accepted_documents, perplexities

# A tokenizer whose tokens are single bytes.
BYTE_RANKS = b"\n".join(base64.b64encode(bytes([i])) + b" %d" % i for i in range(256))


def made_up(rng, syllables, words):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(words))


def corpus(rng, n=240):
    """Made-up text: documents of even id are plain, those of odd id use other syllables."""
    return [(i, made_up(rng, ["ka", "lo", "mi", "sen"] if i % 2 == 0 else ["xq", "zzt", "#!", "kr"], rng.randint(20, 120)))
            for i in range(n)]


def test_score_separates_held_out_documents(spark):
    rows = corpus(random.Random(1)) + [(1000, None), (1001, ""), (1002, "mi " * 100_000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS score", "7 AS part")
    target = spark.createDataFrame([(i,) for i in range(0, 80, 2)] * 2, "doc_id long")
    found = {r.doc_id: r for r in entropy_difference(frame, target, BYTE_RANKS).collect()}
    assert len(found) == len(rows)
    assert max(found[i].score for i in range(80, 240, 2)) < min(found[i].score for i in range(81, 240, 2))
    assert found[1000].n_tokens == 0 and found[1000].score is None and found[1001].target_loss is None
    assert found[1002].n_tokens == 300_000


def test_without_target_or_rows(spark):
    nobody = spark.createDataFrame([], "doc_id long")
    assert entropy_difference(spark.createDataFrame([], "doc_id long, text string"), nobody, BYTE_RANKS).collect() == []
    row = entropy_difference(spark.createDataFrame([(1, "ab")], "doc_id long, text string"), nobody, BYTE_RANKS).first()
    assert abs(row.target_loss - math.log(256)) < 1e-5


def brute_force_losses(texts, scored):
    """Mean loss of each text in ``scored`` under a model of byte pairs counted over ``texts``."""
    pairs = Counter(pair for text in texts for pair in zip([None, *text], text))
    singles = Counter()
    for (_, last), n in pairs.items():
        singles[last] += n

    def share(before, last):
        total = sum(singles.values())
        lower = (max(singles[last] - 0.75, 0) + 0.75 * len(singles) / 256) / total
        after = [n for (first, _), n in pairs.items() if first == before]
        return (max(pairs[before, last] - 0.75, 0) + 0.75 * len(after) * lower) / sum(after) if after else lower

    return [-sum(math.log(share(*pair)) for pair in zip([None, *text], text)) / len(text) for text in scored]


def test_losses_equal_brute_force_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(entropy, "BLOCK_TOKENS", 50)
    rng = random.Random(5)
    rows = [(i, made_up(rng, ["a", "bé", "語", " "], rng.randint(1, 12))) for i in range(40)]
    rows += [(3, "same id, other text"), (None, "no id"), (None, "no id")]
    frame = spark.createDataFrame(rows, "doc_id int, text string").repartition(3)
    found = entropy_difference(frame, spark.createDataFrame([(i,) for i in (1, 3, 8, 3, None)], "doc_id int"), BYTE_RANKS).collect()
    texts = [text.encode() for _, text in rows]
    target = brute_force_losses([text.encode() for i, text in rows if i in (1, 3, 8)], texts)
    every = brute_force_losses(texts, texts)
    expected = sorted((i or -1, len(text), round(a, 4), round(b, 4)) for (i, _), text, a, b in zip(rows, texts, target, every))
    got = sorted((r.doc_id or -1, r.n_tokens, r.target_loss, r.background_loss) for r in found)
    assert len(got) == len(expected) and np.allclose(got, expected, atol=1e-3)


def brute_force_kneser_ney(texts):
    """Probability of the last character of an n-gram of 4 after the others, by counts over ``texts``."""
    counts = {4: Counter(("\x02" * 3 + text)[i:i + 4] for text in texts for i in range(len(text)))}
    for size in (3, 2, 1):
        counts[size] = Counter(gram[1:] for gram in counts[size + 1])

    def discount(size, n):
        seen = Counter(counts[size].values())
        c = {k: max(seen[k], 1) for k in (1, 2, 3, 4)}
        k = min(n, 3)
        return min(max(k - (k + 1) * c[1] / (c[1] + 2 * c[2]) * c[k + 1] / c[k], 0.1), k - 0.1)

    def share(gram):
        size = len(gram)
        if not size:
            return 1 / (len(counts[1]) + 1)
        after = {other: n for other, n in counts[size].items() if other[:-1] == gram[:-1]}
        if not after:
            return share(gram[1:])
        left = sum(discount(size, n) for n in after.values())
        own = after[gram] - discount(size, after[gram]) if gram in after else 0
        return (own + left * share(gram[1:])) / sum(after.values())

    return share


def test_perplexities_equal_brute_force_in_small_blocks(spark, monkeypatch):
    for name, size in (("BLOCK_CHARS", 60), ("PIECE_CHARS", 20), ("SLICE_CHARS", 7), ("HELD_NGRAMS", 9)):
        monkeypatch.setattr(quality_model, name, size)
    rng = random.Random(6)
    rows = [(i, lang, made_up(rng, syllables, rng.randint(1, 5)), rng.choice([True, False, None]))
            for lang, syllables in (("a", ["ab", "b", "\U0001f600"]), ("b", ["ab", "語", "é"])) for i in range(15)]
    rows += [(None, "a", "\0ab", None), (3, "a", "ab", None), (3, "c", "ab", None), (4, "c", "", True), (5, "a", None, True)]
    found = perplexities(spark.createDataFrame(rows, "doc_id int, lang string, words string, training boolean").repartition(3)).collect()
    expected = []
    for name in ("a", "b"):
        share = brute_force_kneser_ney([text for _, lang, text, training in rows if lang == name and training and text])
        assert abs(sum(share("ab" + last) for last in {c for _, lang, text, t in rows if lang == name and t and text for c in text} | {"?"}) - 1) < 1e-9
        expected += [(name, i or -1, math.exp(-sum(math.log(share(("\x02" * 3 + text)[at:at + 4])) for at in range(len(text))) / len(text)))
                     for i, lang, text, _ in rows if lang == name and text]
    got = sorted((r.lang, r.doc_id or -1, r.perplexity) for r in found if r.lang != "c")
    assert [r[:2] for r in got] == [r[:2] for r in sorted(expected)]
    assert np.allclose([r[2] for r in got], [r[2] for r in sorted(expected)], rtol=1e-4)
    assert [r.perplexity for r in found if r.lang == "c"] == [None]


def test_equal_ngrams_are_added_up_before_they_are_handed_on(spark, monkeypatch):
    monkeypatch.setattr(quality_model, "PIECE_CHARS", 10)
    monkeypatch.setattr(quality_model, "HELD_NGRAMS", 30)
    docs = spark.createDataFrame([(i, "a", True, "abcdabcd") for i in range(100)], "doc_id int, lang string, training boolean, words string")
    counted = quality_model._count_ngrams(quality_model._in_blocks(docs.coalesce(1))).collect()
    assert sorted((r.gram, r.n) for r in counted) == [
        ("\x02\x02\x02a", 100), ("\x02\x02ab", 100), ("\x02abc", 100), ("abcd", 200), ("bcda", 100), ("cdab", 100), ("dabc", 100)]


def test_texts_are_not_shuffled_to_their_losses(spark):
    rows = [(i, "a", True, "abcdabcd") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id int, lang string, training boolean, words string")
    tables = {t.name for t in spark.catalog.listTables()}
    measured = perplexities(docs)
    plan = measured._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FlatMapCoGroupsInArrow") == 1 and plan.count("Exchange hashpartitioning(block") == 1
    assert measured.count() == 20 and {t.name for t in spark.catalog.listTables()} == tables


def test_all_training_documents_train_and_are_held_out(spark):
    """Each half is measured by the other half's model, and all others by the mean of both models' losses."""
    rng = random.Random(7)
    rows = [(i, "a", made_up(rng, ["ab", "b", "é"], rng.randint(1, 5)), [True, False, None][i % 3]) for i in range(30)]
    frame = spark.createDataFrame(rows, "doc_id int, lang string, words string, training boolean")
    found = {r.doc_id: r.perplexity for r in perplexities(frame, crossed=True).collect()}
    models = {half: brute_force_kneser_ney([text for *_, text, training in rows if training is half]) for half in (True, False)}
    for i, _, text, training in rows:
        grams = [("\x02" * 3 + text)[at:at + 4] for at in range(len(text))]
        losses = [-sum(math.log(model(gram)) for gram in grams) / len(grams) for half, model in models.items() if half is not training]
        assert math.isclose(found[i], math.exp(sum(losses) / len(losses)), rel_tol=1e-4)


def test_accepts_held_out_documents_like_the_trusted(spark):
    rows = [(i, text, "a") for i, text in corpus(random.Random(3))] + [(900 + i, "other words", None) for i in range(3)]
    rows += [(1000, None, "a"), (1001, "", "a")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'x' AS perplexity", "0 AS place")
    trusted = spark.createDataFrame([(i,) for i in range(0, 160, 2)] * 2, "doc_id long")
    kept = {r.doc_id: r for r in accepted_documents(frame, trusted).collect()}
    assert len([i for i in range(160, 240, 2) if i in kept]) >= 36
    assert not any(i in kept for i in range(1, 240, 2)) and not {1000, 1001} & kept.keys()
    assert all(kept[900 + i].perplexity is None and kept[900 + i].lang is None for i in range(3))


def test_a_language_in_a_rare_script_is_filtered_as_well(spark):
    """Made-up text: most documents are Latin; those in Georgian letters differ only in how the same letters follow each other."""
    rng = random.Random(4)
    good = ["კა", "ლო", "მი", "სენ"]
    rows = [(i, text, "a") for i, text in corpus(rng)]
    rows += [(1000 + i, made_up(rng, good if i % 2 == 0 else ["აკ", "ოლ", "იმ", "ნსე"], rng.randint(20, 120)), "ka") for i in range(160)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(i,) for i in [*range(0, 160, 2), *range(1000, 1110, 2)]], "doc_id long")
    kept = {r.doc_id for r in accepted_documents(frame, trusted).collect()}
    assert len(kept & set(range(1110, 1160, 2))) >= 22 and not kept & set(range(1001, 1160, 2))


def test_quality_of_empty_tables(spark):
    frame = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert accepted_documents(frame, frame.select("doc_id")).collect() == []
    one = spark.createDataFrame([(1, "text", "a")], "doc_id long, text string, lang string")
    assert [r.doc_id for r in accepted_documents(one, frame.select("doc_id")).collect()] == [1]

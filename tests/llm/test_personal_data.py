import random
import re
import time

from pyspark.sql import functions as F

from rentwise.llm.personal_data import KINDS, find_identifiers, find_personal_data, sanitise

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def brute_force(text):
    return sorted((m.start(), n, m.end(), m.group()) for n, (kind, pattern) in enumerate(PLAIN.items())
                  for m in re.finditer(pattern, text or "") if valid(kind, m.group()))


def test_identifiers_equal_plain_search(spark):
    """Random strings of the characters that matter, made up for the test."""
    rng = random.Random(8)
    pieces = ["a@b.c", "@", ".", "x", "1.2.3.4", "256.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1111", "+1 (555) 555-5555",
              "+", " ", "-", "7", "00", "é🙂", "_", "%", "(", ")", "a.b-c@d-e.f.g", "0255.0.0.1", "\n", "12345678901234"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    texts += [None, "", "7" * 5000, "a" * 5000, "a." * 2000 + "@b.c", "1." * 5000, "1 " * 5000, "a@b.c " * 2000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_identifiers(frame).collect()}
    assert found == {i: brute_force(text) for i, text in enumerate(texts)}
    assert sum(map(bool, found.values())) > 1000


def test_long_runs_stay_fast(spark):
    frame = spark.createDataFrame([(1, "7" * 500_000), (2, "a" * 500_000), (3, "a." * 200_000 + "@b.c")], "doc_id long, text string")
    assert {r.doc_id: len(r.spans) for r in find_identifiers(frame).collect()} == {1: 0, 2: 0, 3: 1}


def test_telling_terms_and_sanitised_text(spark):
    """The addresses and the name are made up.  "Zorblax" stands only near one address, "the" stands everywhere."""
    rng = random.Random(9)
    filler = [f"{a}{b}" for a in ("ban", "kol", "mir") for b in ("ta", "so", "lu", "ne")]
    rows = [(i, f"Write to the Zorblax office, secret.one@mail.example the {rng.choice(filler)}") for i in range(5)]
    rows += [(i, f"All {rng.choice(filler)} the {rng.choice(filler)} office") for i in range(5, 60)]
    rows += [(60, None), (61, "only+once@mail.example here"), (62, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS spans", "1 AS term", "'w' AS words")
    spans = find_personal_data(frame)
    found = {r.doc_id: [(KINDS[s.kind], rows[r.doc_id][1][s.start:s.end]) for s in r.spans] for r in spans.collect()}
    assert found[0] == [("term", "Write"), ("term", "Zorblax"), ("email", "secret.one@mail.example")]
    assert found[61] == [("email", "only+once@mail.example")]
    assert all(not found[i] for i in (*range(5, 61), 62)) and len(found) == len(rows)
    clean = frame.select("doc_id", "text").join(spans, "doc_id").select("doc_id", sanitise("text", "spans").alias("text"))
    texts = dict(clean.collect())
    assert texts[1].startswith("[NAME] to the [NAME] office, [EMAIL] the ")
    assert texts[7] == rows[7][1] and texts[60] is None and texts[61] == "[EMAIL] here"


def test_terms_near_identifiers_that_occur_once(spark):
    """Names and addresses made up for the test: every address occurs once, "Quimby" near many of them, the others near one."""
    names = ["".join(chr(97 + int(d)) for d in f"{i:03}") for i in range(20)]
    rows = [(i, f"some plain words for Quimby and Zor{name} at box{i}@mail.example with plain words") for i, name in enumerate(names)]
    rows += [(i, "some plain words for nobody and all at home with more") for i in range(20, 1200)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("size(spans) > 0").collect()
    values = {r.doc_id: [s.value for s in r.spans] for r in found}
    assert values == {i: ["Quimby", f"Zor{name}", f"box{i}@mail.example"] for i, name in enumerate(names)}


def test_telling_terms_are_found_anywhere_in_a_text(spark):
    """Made-up names and addresses: the names stand far from every address, one twice, one right before an address."""
    far = "some plain words with more " * 40
    rows = [(i, f"Zorblax {far}box{i}@mail.example {far}then Zorblax, {far}Quimby:+1 555 010 00{i} {far}") for i in range(10, 15)]
    rows += [(i, f"then {far}") for i in range(20, 1200)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("size(spans) > 0").collect()
    values = {r.doc_id: [s.value for s in r.spans] for r in found}
    assert values == {i: ["Zorblax", f"box{i}@mail.example", "Zorblax", "Quimby", f"+1 555 010 00{i}"] for i in range(10, 15)}
    assert all(dict(rows)[r.doc_id][s.start:s.end] == s.value for r in found for s in r.spans)


def test_terms_of_an_identifier_shared_by_some_documents(spark):
    """Made-up text: most documents have an address of their own; "Zorblax" stands with one that three documents share."""
    far = "some plain words with more " * 10
    rows = [(i, f"{far} u{i}@mail.example") for i in range(1500)]
    rows += [(i, f"Zorblax {far} desk@mail.example and u{i}@mail.example") for i in range(1500, 1503)]
    rows += [(1503, f"Zorblax {far}"), (1504, f"and {far}")]
    found = {r.doc_id: [s.value for s in r.spans] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1502] == ["Zorblax", "desk@mail.example", "and", "u1502@mail.example"]
    assert found[3] == ["u3@mail.example"] and found[1503] == found[1504] == []


def test_overlapping_spans_and_empty_table(spark):
    row = spark.createDataFrame([("+14111111111111111 x",)], "text string").select(sanitise("text", F.expr(
        "array(named_struct('start', 0, 'kind', 3, 'end', 5, 'value', ''), named_struct('start', 1, 'kind', 2, 'end', 18, 'value', ''))")).alias("t"))
    assert row.first().t == "[PHONE] x"
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_very_many_matches_in_one_text(spark):
    """Made-up addresses; copying all matches at each one would take minutes."""
    text, before = " ".join(f"u{i}@ex.org" for i in range(60_000)), time.monotonic()
    spans = find_identifiers(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans
    assert time.monotonic() - before < 60
    assert len(spans) == 60_000 and all(text[s.start:s.end] == s.value == f"u{i}@ex.org" for i, s in enumerate(spans))

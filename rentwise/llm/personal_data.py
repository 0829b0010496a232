"""Personal data in texts: direct identifiers by pattern, and the terms that give them away by co-occurrence.

A term discloses an identifier of its document as far as seeing the term makes the identifier likely, wherever in the
text the two stand.  The measure is their pointwise mutual information over the whole corpus, as a share of all the
information in the identifier: 1 means that the term occurs in no other document.  Most identifiers occur once, so a name
that recurs, each time with another one, is also measured against all identifiers together.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.llm.common import written

UNSEEN = 1  # documents added to those that hold a term, as if it stood in them away from every identifier
DISCLOSURE = 0.9  # share of an identifier's information from which on a term is sanitised

PART_MATCHES = 256  # matches of one text that are gathered at a time

# Possessive quantifiers keep matching linear on long runs.  A match may start within such a run only where the previous
# match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without a match of these has none of the pattern's either, and costs one fast look.
SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
KINDS = (*PATTERNS, "term")
TERM = r"(?<!\S)\p{L}{3,}+(?=\p{P}*+(?:\s|$))"
BYTE = r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})$"


def _located(df: DataFrame, text: str, pattern: str, name: str, sign: str | None = None) -> DataFrame:
    """Add array column ``name``: offset (code points from 0) and value of every match, leftmost and non-overlapping.

    The text between matches and the matches themselves give the offsets.
    """
    wanted = F.col(text).rlike(sign) if sign else F.lit(True)
    df = df.withColumn(name, F.when(wanted, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))))
    df = df.withColumn("_between", F.when(F.size(name) > 0, F.split(text, pattern, -1)))
    matches = "array<struct<start:int,value:string>>"

    def grown(found, more, kind):
        return F.concat(F.coalesce(found, F.array().cast(kind)), F.array(more))

    def located(start, part):
        """Offset after part ``part`` of the matches, and the matches in it."""
        first = part * PART_MATCHES
        return F.aggregate(
            F.sequence(first, F.least(first + PART_MATCHES, F.size(name)) - 1),
            F.struct(start.alias("at"), F.lit(None).cast(matches).alias("found")),
            lambda sofar, i: F.struct(
                (sofar.at + F.length(F.get("_between", i)) + F.length(F.get(name, i))).alias("at"),
                grown(sofar.found, F.struct((sofar.at + F.length(F.get("_between", i))).alias("start"), F.get(name, i).alias("value")), matches)
                .alias("found")))

    # Adding to an array copies it, so matches are gathered in parts of bounded length first.
    spans = F.aggregate(
        F.sequence(F.lit(0), F.floor((F.size(name) - 1) / PART_MATCHES).cast("int")),
        F.struct(F.lit(0).alias("at"), F.lit(None).cast(f"array<{matches}>").alias("found")),
        lambda sofar, part: F.get(F.transform(F.array(located(sofar.at, part)), lambda done: F.struct(
            done.at.alias("at"), grown(sofar.found, done.found, f"array<{matches}>").alias("found"))), F.lit(0)),
        lambda sofar: F.flatten(sofar.found))
    return df.withColumn(name, F.when(F.size(name) > 0, spans)).drop("_between")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the check-digit test of card numbers."""
    backwards = F.reverse(_digits(value))

    def weighted(i):
        digit = F.substring(backwards, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(backwards)), F.lit(0), lambda total, i: total + weighted(i)) % 10 == 0


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(F.split(value, r"\."), lambda part: part.rlike(BYTE)),
    "card": lambda value: F.when(F.length(_digits(value)).between(14, 19), _luhn(value)).otherwise(False),
    "phone": lambda value: F.length(_digits(value)).between(10, 15),
}


def _valid_spans(number: int, kind: str) -> Column:
    """The matches in column ``kind`` that pass its test, as spans; matches that fail are dropped."""
    matches = F.coalesce(kind, F.array().cast("array<struct<start:int,value:string>>"))
    return F.transform(F.filter(matches, lambda match: VALID[kind](match.value)), lambda match: F.struct(
        match.start.alias("start"), F.lit(number).alias("kind"), (match.start + F.length(match.value)).alias("end"),
        match.value.alias("value")))


def _with_spans(rows: DataFrame) -> DataFrame:
    """Add ``spans`` (array of start, kind number, end, value; ordered): the identifiers in column ``words``."""
    df = rows
    for kind, pattern in PATTERNS.items():
        df = _located(df, "words", pattern, kind, SIGNS[kind])
    lists = [_valid_spans(number, kind) for number, kind in enumerate(PATTERNS)]
    return df.select(*rows.columns, F.array_sort(F.concat(*lists)).alias("spans"))


def find_identifiers(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (array of start, kind number, end, value; ordered) of every document's identifiers."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("words"))
    return _with_spans(rows).select("doc_id", "spans")


def _with_terms(rows: DataFrame) -> DataFrame:
    """Add ``terms`` (array of start, value): all terms in column ``words``, which end at white space or an identifier."""
    df = rows.withColumn("_rest", F.col("words"))
    for kind, pattern in PATTERNS.items():
        # Line breaks take an identifier's place: offsets stay, and no pattern matches across them.
        pieces = F.zip_with(F.split("_rest", pattern, -1), F.regexp_extract_all("_rest", F.lit(pattern), F.lit(0)), lambda between, match: F.concat(
            between, F.when(match.isNull(), "").when(VALID[kind](match), F.repeat(F.lit("\n"), F.length(match))).otherwise(match)))
        df = df.withColumn("_rest", F.when(F.col("_rest").rlike(SIGNS[kind]), F.array_join(pieces, "")).otherwise(F.col("_rest")))
    return _located(df, "_rest", TERM, "terms").drop("_rest")


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", disclosure: float = DISCLOSURE) -> DataFrame:
    """All spans to sanitise in every document: ``doc_id``, ``spans`` (array of start, kind, end, value).

    ``kind`` is a position in KINDS; spans are ordered by start, then kind, with offsets in code points and the end
    exclusive.  Spans of different kinds may overlap.  A null or empty text has no spans.  Rows with the same id count as
    documents of their own.

    Every term of a document with an identifier is measured, and a telling one is a span wherever it stands there.  A term
    found in one document only, with an identifier found only there, counts as telling from about a thousand documents on;
    in fewer, any word may be rare by chance.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("words"))
    has_any = F.size("spans") > 0
    spans = written(_with_spans(rows).select(F.monotonically_increasing_id().alias("row"), "doc_id", "spans",
                                             F.when(has_any, F.col("words")).alias("words")), "personal-identifiers")
    identified = spans.where(has_any)
    total, with_any = max(spans.count(), 1), identified.count()
    terms = written(_with_terms(identified.select("row", "words")).select("row", "terms"), "personal-terms")
    places = terms.select("row", F.explode("terms").alias("t")).withColumn("word", F.xxhash64(F.lower("t.value")))

    # Identifiers that stand in the same documents tell the same, so one of them is enough.
    values = identified.select("row", F.explode(F.array_distinct(F.transform("spans", lambda s: s.value))).alias("value"))
    of_value = values.groupBy("value").agg(F.count("*").alias("with_value"), F.bit_xor(F.xxhash64("row")).alias("documents"))
    groups = written(values.join(of_value, "value").select("row", "with_value", "documents").distinct(), "personal-values")
    most = groups.agg(F.max("with_value")).first()[0] or 0

    def tells(both, with_value):
        """The mutual information's share, solved for how likely the term makes the identifier."""
        return both / (F.col("with_term") + UNSEEN) >= F.pow(with_value / F.lit(float(total)), F.lit(1 - disclosure))

    # How many documents hold each word, counted by its hash before the shuffle.
    words = F.explode(F.array_distinct(F.split(F.lower("words"), r"\P{L}+")))
    of_word = rows.select(words.alias("term")).groupBy(F.xxhash64("term").alias("word")).agg(F.count("*").alias("with_term"))
    held = places.select("row", "word").distinct()
    # An identifier is in at least the documents that it shares with a term, which rules out common words early.
    shared = F.least("with_identifier", F.lit(most))
    rare = written(held.groupBy("word").agg(F.count("*").alias("with_identifier")).join(of_word, "word")
                   .withColumn("tells_any", tells(F.col("with_identifier"), F.lit(with_any)))
                   .where(F.col("tells_any") | tells(shared, shared)), "personal-rare-terms")
    candidates = written(held.join(rare, "word").select("row", "word", "with_term", "tells_any"), "personal-candidates")

    pairs = written(candidates.where("NOT tells_any").join(groups, "row")
                    .where(tells(F.least("with_value", "with_term"), F.col("with_value")))
                    .select("row", "word", "with_term", "with_value", "documents"), "personal-pairs")
    tie = ["word", "with_term", "with_value", "documents"]
    ties = pairs.groupBy(tie).agg(F.count("*").alias("both")).where(tells(F.col("both"), F.col("with_value")))
    telling = candidates.where("tells_any").select("row", "word").unionByName(pairs.join(ties, tie).select("row", "word")).distinct()

    start = F.col("t.start")
    found = places.join(telling, ["row", "word"]).groupBy("row").agg(F.collect_list(F.struct(
        start.alias("start"), F.lit(len(PATTERNS)).alias("kind"), (start + F.length("t.value")).alias("end"),
        F.col("t.value").alias("value"))).alias("found"))
    every = F.when(F.col("found").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", "found")))
    return spans.join(found, "row", "left").select("doc_id", every.alias("spans"))


def sanitise(text: Column | str, spans: Column | str) -> Column:
    """``text`` with its spans replaced: identifiers by their kind, a capitalised term by [NAME]; other terms are removed.

    Of overlapping spans, the first stands for all that they cover.
    """
    text, spans = (F.col(c) if isinstance(c, str) else c for c in (text, spans))
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind in PATTERNS))

    def step(done, span):
        covered = span.start < done.at
        instead = F.when(covered, "").when(span.kind < len(PATTERNS), F.get(names, span.kind)) \
            .when(span.value.rlike(r"^\p{Lu}"), "[NAME]").otherwise("")
        kept = F.substring(text, done.at + 1, F.greatest(span.start - done.at, F.lit(0)))
        return F.struct(F.greatest(done.at, span.end).alias("at"), F.concat(done.out, kept, instead).alias("out"))

    replaced = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                           lambda done: F.concat(done.out, F.substring(text, done.at + 1, F.length(text))))
    return F.when(F.size(spans) > 0, replaced).otherwise(text)

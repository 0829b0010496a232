"""Quality filter: perplexity under interpolated modified Kneser-Ney models of trusted text, one per language.

1. Documents are dealt into compressed blocks, and the character n-grams of each block are counted.
2. Trusted documents' counts are summed per language and turned into losses, all in Spark tables that grow with the text.
3. Each block gets the losses of its own n-grams by a join and measures its documents with them.
"""

from __future__ import annotations

import bz2
import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentwise.llm.common import written
from rentwise.operators.broadcast import bounded_broadcast
from rentwise.session import job_dir

ORDER = 4
BEFORE = "\x02" * (ORDER - 1)  # stands before every text
BLOCK_CHARS = 1 << 25  # documents that share one table of losses; larger blocks repeat fewer n-grams
PIECE_CHARS = 1 << 20  # characters of a block that are packed, and later unpacked, at once
SLICE_CHARS = 1 << 18  # characters that a task turns into n-grams at once
HELD_NGRAMS = 1 << 19  # n-grams that a task gathers before it adds up equal ones, and hands them on if most differ
SENT_IDS = 1 << 20  # ids of trusted documents that are sent to all tasks; if there are more, texts and ids are shuffled
KEPT_SHARE = 0.98  # share of a language's trusted documents that its threshold keeps
FACTORS = np.array([xxhash.xxh64_intdigest(b"", seed) | 1 for seed in range(ORDER)], np.uint64)


def _language_number(lang: str) -> int:
    return xxhash.xxh64_intdigest(lang.encode())


def _slices(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts in groups of about SLICE_CHARS: their places in the list, and each text or piece with what stands before it."""
    places, pieces, size = [], [], 0
    for place, text in enumerate(texts):
        padded = BEFORE + text
        for start in range(0, len(text), SLICE_CHARS):
            places.append(place)
            pieces.append(padded[start:start + SLICE_CHARS + ORDER - 1])
            size += len(pieces[-1])
            if size >= SLICE_CHARS:
                yield places, pieces
                places, pieces, size = [], [], 0
    if pieces:
        yield places, pieces


def _ngrams(pieces: list[str], langs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A number for every n-gram of the pieces, the piece that holds it, and where it starts in the characters, which come last.

    The numbers are 64-bit hashes of the characters and of the piece's number in ``langs``.
    """
    points = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) - (ORDER - 1)
    spans = np.stack([sizes, np.full(len(sizes), ORDER - 1)], axis=1).ravel()
    starts = np.flatnonzero(np.repeat(np.tile([True, False], len(sizes)), spans))  # those that don't reach into the next piece
    mixed = sum(points[place:len(points) - ORDER + 1 + place] * factor for place, factor in enumerate(FACTORS))
    holders = np.repeat(np.arange(len(sizes)), sizes)
    return mixed[starts] + langs[holders], holders, starts, points


def _packed(documents: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, documents.schema) as stream:
        stream.write_batch(documents)
    return bz2.compress(sink.getvalue())


def _unpacked(documents: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(bz2.decompress(documents)).read_next_batch()


def _in_blocks(rows: DataFrame) -> DataFrame:
    """``block`` and ``documents``: neighbouring rows, compressed, share a block until it is full.

    Texts are written once more to be read twice; compressed, they take a third of the space.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            ends = size + np.cumsum(pc.utf8_length(batch.column("words")).to_numpy(zero_copy_only=False), dtype=np.int64)
            before = np.concatenate([[size], ends[:-1]])[:len(ends)]
            for start, end in _runs(before // PIECE_CHARS):
                yield pa.RecordBatch.from_pydict({"block": pa.array([first + before[start] // BLOCK_CHARS], pa.int64()),
                                                  "documents": pa.array([_packed(batch.slice(start, end - start))], pa.binary())})
                size = int(ends[end - 1])

    return rows.mapInArrow(pack, "block long, documents binary")


def _written_by_block(blocks: DataFrame) -> DataFrame:
    """Write ``blocks`` in buckets of whole blocks and return them, so that a later grouping by block need not shuffle the texts."""
    spark, name = blocks.sparkSession, f"quality_blocks_{uuid.uuid4().hex}"
    (blocks.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block")
     .option("path", job_dir(spark, "quality-blocks")).format("parquet").saveAsTable(name))
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # an external table: only its catalog entry goes, the files stay
    return table


def _runs(numbers: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal numbers."""
    edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
    return list(zip(edges, edges[1:])) if len(numbers) else []


def _distinct(numbers: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct number, and the sum of its rows of ``n``, column by column."""
    found = pa.array(numbers).dictionary_encode()
    kinds, places = found.indices.to_numpy(), np.empty(len(found.dictionary), np.int64)
    places[kinds] = np.arange(len(kinds))
    return places, np.stack([np.bincount(kinds, column, len(places)) for column in n.T], axis=1)


def _count_ngrams(blocks: DataFrame) -> DataFrame:
    """The n-grams of each block: ``block``, ``lang``, ``gram``, and how often it occurs where ``training`` is true and false.

    These counts are ``n`` and ``n_false``; documents where it is null add 0.  An n-gram can have several rows in a block; their counts add up.
    """
    def merged(parts: list[tuple]) -> tuple:
        numbers, n, langs, characters = (np.concatenate(part) for part in zip(*parts))
        first, n = _distinct(numbers, n)
        return numbers[first], n, langs[first], characters[first]

    def table(block: int, parts: list[tuple], names: list[str]) -> pa.RecordBatch:
        _, n, langs, characters = merged(parts)
        text = characters.astype("<u4").tobytes().decode("utf-32-le")
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(n), block)), pa.array(names).take(pa.array(langs)),
             pa.array([text[i:i + ORDER] for i in range(0, len(text), ORDER)], pa.string()), *(pa.array(column.astype(np.int64)) for column in n.T)],
            ["block", "lang", "gram", "n", "n_false"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, names = None, [], {}
        for batch in batches:
            for block, documents in zip(batch.column("block").to_pylist(), batch.column("documents")):
                if parts and block != current:
                    yield table(current, parts, list(names))
                    parts, names = [], {}
                current, rows = block, _unpacked(documents.as_py())
                langs = np.array([names.setdefault(name, len(names)) for name in rows.column("lang").to_pylist()])
                seeds = np.array([_language_number(name) for name in names], np.uint64)
                training = np.array([(flag is True, flag is False) for flag in rows.column("training").to_pylist()])
                for places, pieces in _slices(rows.column("words").to_pylist()):
                    numbers, holders, starts, points = _ngrams(pieces, seeds[langs[places]])
                    windows = np.lib.stride_tricks.sliding_window_view(points, ORDER)
                    first, n = _distinct(numbers, training[places][holders])
                    parts.append((numbers[first], n, langs[places][holders[first]], windows[starts[first]]))
                    if sum(len(part[0]) for part in parts) > HELD_NGRAMS:
                        parts = [merged(parts)]
                        if len(parts[0][0]) > HELD_NGRAMS // 2:
                            yield table(current, parts, list(names))
                            parts = []
        if parts:
            yield table(current, parts, list(names))

    return blocks.mapInArrow(count, "block long, lang string, gram string, n long, n_false long")


def ngram_losses(counted: DataFrame) -> DataFrame:
    """Loss (negative log probability) of each n-gram's last character after the others: ``lang``, ``gram``, ``loss``.

    ``counted`` has ``lang``, ``gram`` and ``n``, in any number of rows per n-gram; those never seen in training text have
    a count of 0 and get their loss from shorter n-grams.  Shorter ones count in how many different places they occur
    rather than how often.  Characters that a language's training text lacks share the place of one.  Languages without
    training text have no rows.
    """
    longest = written(counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "quality-ngrams")
    levels = [longest]
    for size in range(ORDER - 1, 0, -1):
        shorter = F.substring("gram", 2, size).alias("gram")
        levels.append(levels[-1].groupBy("lang", shorter).agg(F.count_if(F.col("n") > 0).alias("n")))
    grams = written(reduce(DataFrame.unionByName, (level.withColumn("size", F.lit(ORDER - i)) for i, level in enumerate(levels))),
                    "quality-levels")

    # The discounts for n-grams seen once, twice and more often, kept between 0.1 and k - 0.1 where few n-grams make the
    # estimate unsteady.
    c = {k: F.greatest(F.count_if(F.col("n") == k), F.lit(1)).cast("double") for k in (1, 2, 3, 4)}
    base = c[1] / (c[1] + 2 * c[2])
    discounts = written(grams.where("n > 0").groupBy("lang", "size").agg(*(
        F.least(F.greatest(k - (k + 1) * base * c[k + 1] / c[k], F.lit(0.1)), F.lit(k - 0.1)).alias(f"d{k}") for k in (1, 2, 3))),
        "quality-discounts")

    taken = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    # A context is followed by at most as many n-grams as there are characters.
    context = Window.partitionBy("lang", "size", F.expr("substring(gram, 1, size - 1)"))
    total = F.sum("n").over(context)
    shares = written(grams.join(discounts, ["lang", "size"]).withColumn("taken", taken).select(
        "lang", "size", "gram",
        F.when(total > 0, (F.col("n") - F.col("taken")) / total).otherwise(0.0).alias("share"),
        F.when(total > 0, F.sum("taken").over(context) / total).otherwise(1.0).alias("left"),
        F.count_if(F.col("n") > 0).over(context).alias("kinds")), "quality-shares")

    found = shares.where("size = 1").select("lang", "gram", (F.col("share") + F.col("left") / (F.col("kinds") + 1)).alias("p"))
    for size in range(2, ORDER + 1):
        lower = found.select("lang", F.col("gram").alias("shorter"), F.col("p").alias("lower"))
        found = (shares.where(F.col("size") == size).withColumn("shorter", F.substring("gram", 2, size - 1))
                 .join(lower, ["lang", "shorter"]).select("lang", "gram", (F.col("share") + F.col("left") * F.col("lower")).alias("p")))
    return found.select("lang", "gram", (-F.log("p")).cast("float").alias("loss"))


def _measure(blocks: DataFrame, known: DataFrame, schema: StructType) -> DataFrame:
    """``schema``'s columns of all documents and their ``perplexity`` per character, by the losses known to their block.

    Where ``training`` is true, ``loss_false`` counts; where it is false, ``loss``; where it is null, the mean of both.
    """
    def measure(packed: pa.Table, known: pa.Table) -> pa.Table:
        langs = known["lang"].to_pylist()
        seeds = {name: _language_number(name) for name in set(langs)}
        points = np.frombuffer("".join(known["gram"].to_pylist()).encode("utf-32-le"), "<u4").reshape(-1, ORDER)
        numbers = pa.array((points * FACTORS).sum(axis=1, dtype=np.uint64) + np.array([seeds[name] for name in langs], np.uint64))
        own_loss, other = known["loss"].to_numpy(), known["loss_false"].to_numpy()
        losses, models = np.stack([(own_loss + other) / 2, other, own_loss]), {None: 0, True: 1, False: 2}
        results = []
        for data in packed["documents"]:
            documents = _unpacked(data.as_py())
            names = documents["lang"].to_pylist()
            rows = [row for row, name in enumerate(names) if name in seeds]
            texts = documents["words"].take(pa.array(rows, pa.int64())).to_pylist()
            own, sums, found = np.array([seeds[names[row]] for row in rows], np.uint64), np.zeros(len(rows)), [None] * len(names)
            training = documents["training"].to_pylist()
            model = np.array([models[training[row]] for row in rows], np.int64)
            for places, pieces in _slices(texts):
                grams, holders, _, _ = _ngrams(pieces, own[places])
                np.add.at(sums, places, np.bincount(holders, losses[model[places][holders], pc.index_in(pa.array(grams), numbers).to_numpy()],
                                                      len(places)))
            for row, text, total in zip(rows, texts, sums):
                found[row] = float(np.exp(total / len(text)))
            results.append(pa.table([*(documents[name] for name in schema.names), pa.array(found, pa.float64())],
                                    [*schema.names, "perplexity"]))
        return pa.concat_tables(results)

    return blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        measure, StructType([*schema.fields]).add("perplexity", "double"))


def perplexities(docs: DataFrame, crossed: bool = False) -> DataFrame:
    """``doc_id``, ``lang``, ``training`` and ``perplexity`` of all rows with text.

    ``docs`` has ``doc_id``, ``lang`` (not null), ``words`` and ``training``, true for the documents that train their
    language's model.  The perplexity is per character, and null in a language without training text.

    ``crossed`` also trains a model of the documents where ``training`` is false.  Either half is then measured by the
    other's model, so that no document is measured by a model that knows it, and the rest by the mean of both models'
    losses.  A language needs text in both halves.
    """
    rows = docs.where(F.length("words") > 0).select("doc_id", "lang", "training", "words")
    blocks = _written_by_block(_in_blocks(rows))
    counted = written(_count_ngrams(blocks), "quality-counts")
    losses = ngram_losses(counted)
    if crossed:
        others = ngram_losses(counted.select("lang", "gram", F.col("n_false").alias("n"))).withColumnRenamed("loss", "loss_false")
        losses = losses.join(others, ["lang", "gram"])
    else:
        losses = losses.withColumn("loss_false", F.col("loss"))
    known = counted.select("block", "lang", "gram").join(losses, ["lang", "gram"])
    return _measure(blocks, known.select("block", "lang", "gram", "loss", "loss_false"), rows.drop("words").schema)


def accepted_documents(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       lang: str = "lang") -> DataFrame:
    """Documents that read like trusted text: ``doc_id``, ``lang``, ``perplexity`` and the ``threshold`` of their language.

    ``trusted`` lists trusted documents by ``doc_id``.  All of them train the models and set the thresholds: they are halved
    by hash, each half is measured by the model of the other, and a quantile of all these perplexities is the threshold.
    Documents without text are rejected.  A null language is a language of its own; one without trusted text in both halves
    has nothing to reject by, so its documents are kept, with nulls.  Rows with the same id are judged each on its own.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(lang), F.lit("")).alias("lang"), F.col(text).alias("words"))
    listed = written(trusted.select(F.col(doc_id).alias("doc_id")).distinct(), "quality-trusted")
    halves = listed.withColumn("training", F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0)
    scored = written(perplexities(rows.join(bounded_broadcast(halves, SENT_IDS), "doc_id", "left"), crossed=True), "quality-scores")
    thresholds = written(scored.where("training IS NOT NULL").groupBy("lang")
                         .agg(F.percentile_approx("perplexity", KEPT_SHARE, 100_000).alias("threshold")), "quality-thresholds")
    kept = scored.join(thresholds, "lang", "left").where("threshold IS NULL OR perplexity <= threshold")
    return kept.select("doc_id", F.nullif("lang", F.lit("")).alias("lang"), "perplexity", "threshold")

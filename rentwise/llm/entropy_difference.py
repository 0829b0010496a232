"""Cross-entropy difference: how much better a target model predicts a text than a background model does."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentwise.llm.byte_bpe import encoding, token_ids
from rentwise.llm.common import written

DISCOUNT = 0.75
ID_BITS = 20  # a pair is (token before << ID_BITS) + token
START = (1 << ID_BITS) - 1  # stands before the first token of a document
BLOCK_TOKENS = 1 << 22  # documents are scored in blocks of about this many tokens


def pairs_of(ids: np.ndarray) -> np.ndarray:
    """One pair of tokens per token (it comes last), as a single number."""
    ids = ids.astype(np.int64)
    before = np.empty(len(ids), np.int64)
    before[:1], before[1:] = START, ids[:-1]
    return (before << ID_BITS) + ids


def _tokenized(rows: DataFrame, ranks: bytes, kind: str) -> DataFrame:
    """``doc_id``, ``part``, ``ids`` and ``block`` of rows with ``words``; neighbouring rows share a block until it is full.

    The ids are packed as numbers of the numpy type ``kind``.
    """
    schema = StructType().add(rows.schema["doc_id"]).add(rows.schema["part"]).add("ids", "binary").add("block", "long")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            words = batch.column("words")
            start, ids, held = 0, [], 0
            for row, value in enumerate(words, 1):
                found = token_ids(value.as_py() or "", ranks)
                ids.append(found.astype(kind).tobytes())
                held += len(found)
                if row == len(words) or size + held >= BLOCK_TOKENS:
                    part = batch.slice(start, row - start)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), part.column("part"), pa.array(ids, pa.binary()), pa.array(np.full(len(part), block))],
                        ["doc_id", "part", "ids", "block"])
                    size += held
                    if size >= BLOCK_TOKENS:
                        block, size = block + 1, 0
                    start, ids, held = row, [], 0

    return rows.select("doc_id", "part", "words").mapInArrow(encode, schema)


def _count_pairs(tokens: DataFrame, kind: str) -> DataFrame:
    """How often each pair occurs in each block: ``block``, ``pair``, ``target`` (in target documents) and ``every``."""
    def tally(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        found, places = np.unique(np.concatenate(keys), return_inverse=True)
        return found, np.bincount(places, np.concatenate(counts), len(found)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, keys, counts, held = None, [], [], 0

        def settled() -> pa.RecordBatch:
            # The last bit of a key tells target documents from others.
            found, n = tally(keys, counts)
            pairs, places = np.unique(found >> 1, return_inverse=True)
            target = np.bincount(places, n * (found & 1), len(pairs)).astype(np.int64)
            every = np.bincount(places, n, len(pairs)).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), current)), pa.array(pairs), pa.array(target), pa.array(every)],
                                              ["block", "pair", "target", "every"])

        for batch in batches:
            for block, part, ids in zip(batch.column("block").to_pylist(), batch.column("part").to_pylist(), batch.column("ids")):
                if block != current:
                    if keys:
                        yield settled()
                    current, keys, counts, held = block, [], [], 0
                ids = np.frombuffer(ids.as_py(), kind)
                keys.append((pairs_of(ids) << 1) + part)
                counts.append(np.ones(len(ids), np.int64))
                held += len(ids)
                if held > BLOCK_TOKENS // 4:
                    found, n = tally(keys, counts)
                    keys, counts, held = [found], [n], 0
        if keys:
            yield settled()

    return tokens.select("block", "part", "ids").mapInArrow(count, "block long, pair long, target long, every long")


def _share(seen: Column, total: Column, kinds: Column, lower: Column) -> Column:
    """Interpolated absolute discounting; a context never seen leaves all to the shorter one."""
    return F.when(total > 0, (F.greatest(seen - DISCOUNT, F.lit(0)) + DISCOUNT * kinds * lower) / total).otherwise(lower)


def pair_losses(counted: DataFrame, vocabulary: int) -> DataFrame:
    """Loss (negative log probability) of each pair's last token after its first: ``pair``, ``target_loss``, ``background_loss``.

    ``counted`` has ``pair``, ``target`` and ``every``, in any number of rows per pair.  Both models know the same
    ``vocabulary`` tokens.  Only the tables with one row per token of the vocabulary are broadcast.
    """
    models = ("target", "every")
    pairs = counted.groupBy("pair").agg(*(F.sum(m).alias(m) for m in models)).select(
        "pair", *models, F.shiftright("pair", ID_BITS).alias("before"), F.col("pair").bitwiseAND(START).alias("token"))
    pairs = written(pairs, "entropy-pairs")
    tokens = written(pairs.groupBy("token").agg(*(F.sum(m).alias(m) for m in models)), "entropy-tokens")
    sums = tokens.agg(*(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in models), *(F.count_if(F.col(m) > 0).alias(f"{m}_kinds") for m in models)).first()
    single = tokens.select("token", *(
        _share(F.col(m), F.lit(sums[m]), F.lit(sums[f"{m}_kinds"]), F.lit(1 / vocabulary)).alias(f"{m}_single") for m in models))
    contexts = pairs.groupBy("before").agg(*(F.sum(m).alias(f"{m}_total") for m in models),
                                           *(F.count_if(F.col(m) > 0).alias(f"{m}_kinds") for m in models))
    losses = [(-F.log(_share(*(F.col(m + part) for part in ("", "_total", "_kinds", "_single"))))).cast("float") for m in models]
    return (pairs.join(F.broadcast(single), "token").join(F.broadcast(contexts), "before")
            .select("pair", losses[0].alias("target_loss"), losses[1].alias("background_loss")))


def entropy_difference(docs: DataFrame, target: DataFrame, ranks: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document by its mean loss under a target model less that under a background model.

    The target model is counted over the documents that ``target`` lists by ``doc_id``, the background model over all;
    both are models of token pairs with the vocabulary of one tokenizer (``ranks``, the content of its rank file) and the
    same smoothing.  Returns ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` (nats per
    token; lower is closer to the target), one row per row of ``docs``.  A null or empty text has no tokens and null
    losses.  Without target documents, that model gives all tokens equal shares.  Rows with the same id are scored each
    on its own, and all are target documents if the id is listed; a null id never is.

    Pair counts are tables that grow with the corpus.  Each block of documents gets the losses of its own distinct pairs
    by a join, so a task holds one block and its pairs, never a whole model.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("words"))
    listed = written(target.select(F.col(doc_id).alias("doc_id")).distinct().withColumn("part", F.lit(1)), "entropy-target")
    # The list grows with the corpus, so the join is a shuffle at every size.
    parted = rows.join(listed.hint("merge"), "doc_id", "left").select("doc_id", "words", F.coalesce("part", F.lit(0)).alias("part"))
    tokenizer = encoding(ranks)
    kind = "<u2" if tokenizer.max_token_value < 1 << 16 else "<u4"
    tokens = written(_tokenized(parted, ranks, kind), "entropy-tokenized")
    counted = written(_count_pairs(tokens, kind), "entropy-counts")
    losses = written(pair_losses(counted, tokenizer.n_vocab), "entropy-losses")
    needed = counted.select("block", "pair").distinct().join(losses.hint("merge"), "pair")
    schema = (StructType().add(tokens.schema["doc_id"]).add("n_tokens", "long").add("target_loss", "double")
              .add("background_loss", "double"))

    def score(documents: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["pair"].to_numpy())
        pairs = known["pair"].to_numpy()[order]
        models = [known[name].to_numpy()[order] for name in ("target_loss", "background_loss")]
        sizes, means = [], ([], [])
        for ids in documents["ids"]:
            places = np.searchsorted(pairs, pairs_of(np.frombuffer(ids.as_py(), kind)))
            sizes.append(len(places))
            for found, model in zip(means, models):
                found.append(float(model[places].mean(dtype=np.float64)) if len(places) else None)
        return pa.table({"doc_id": documents["doc_id"], "n_tokens": pa.array(sizes, pa.int64()),
                         "target_loss": pa.array(means[0], pa.float64()), "background_loss": pa.array(means[1], pa.float64())})

    scored = tokens.select("doc_id", "ids", "block").groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(score, schema)
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))

"""Hard negatives: for chosen vectors, those of other labels that come close to, but not past, their nearest of the same label.

Anchors are compared with all rows in blocks, twice.  The first time finds each anchor's positives, whose scores say which
rows can become negatives; the second time keeps only those.  The scores then go through a secondary sort: their keys are
(anchor, descending score, id), partitioned by anchor alone, so that one pass over a sorted partition opens a window at
each positive and hands out the negatives that follow, without ever holding an anchor's rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.llm.common import written

ANCHOR_ROWS = 1_024  # anchors per block
BLOCK_ROWS = 8_192  # rows per block that they are compared with
SCALE = 256  # components are rounded down to this fraction of one, which makes scores exact integers
POSITIVES = 5
NEGATIVES = 5
LOWEST_PERCENT = 80  # of its positive's score that a negative has to reach

SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"

Key = tuple[int, int, bool, int]  # anchor, negated score, whether it is a negative, id


def integer_products(anchors: pa.Array, others: pa.Array, scale: int = SCALE) -> np.ndarray:
    """Inner products of the scaled vectors as longs; missing last components count as zero, and results past a long's range as its limit."""
    def scaled(vectors: pa.Array, width: int) -> np.ndarray:
        matrix = np.zeros((len(vectors), width))
        lengths = np.diff(vectors.offsets.to_numpy())
        matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
        return np.floor(matrix * scale)

    width = max((int(np.diff(v.offsets.to_numpy()).max(initial=0)) for v in (anchors, others)), default=0)
    left, right = scaled(anchors, width), scaled(others, width)
    if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * width < 2**53:  # exact in double precision
        return (left @ right.T).astype(np.int64)
    exact = [[int(x) for x in row] for row in left], [[int(x) for x in row] for row in right]
    products = [[sum(map(int.__mul__, a, b)) for b in exact[1]] for a in exact[0]]
    return np.array([[max(-2**63, min(2**63 - 1, p)) for p in row] for row in products], np.int64).reshape(len(left), len(right))


def _first(scores: np.ndarray, ids: np.ndarray, wanted: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` wanted rows with the greatest scores, ties by smaller id."""
    places = np.flatnonzero(wanted)
    if len(places) > count:  # all that tie with the last one stay, for the ids to decide
        places = places[scores[places] >= np.partition(scores[places], -count)[-count]]
    return places[np.lexsort((ids[places], -scores[places]))][:count]


def _compare(table: pa.Table) -> pa.Table:
    """Rows of this block that may count for its anchors: positives, or negatives once the positives' scores are known."""
    anchors, others = (table.filter(pa.array(np.equal(table["is_anchor"].to_numpy(), flag))).combine_chunks() for flag in (True, False))
    found = [(np.zeros(0, np.int64),) * 3]
    if len(anchors) and len(others):
        products = integer_products(anchors["vector"].chunk(0), others["vector"].chunk(0))
        ids, labels = others["id"].to_numpy(), others["label"].to_numpy()
        for anchor, label, windows, scores in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), anchors["scores"].to_pylist(), products):
            if windows is None:
                kept = _first(scores, ids, (labels == label) & (ids != anchor), POSITIVES)
            else:
                other = labels != label
                floors = [-(-LOWEST_PERCENT * top // 100) for top in windows]
                kept = np.unique(np.concatenate([np.zeros(0, np.int64), *(
                    _first(scores, ids, other & (scores <= top) & (scores >= floor), NEGATIVES) for top, floor in zip(windows, floors))]).astype(np.int64))
            found.append((np.full(len(kept), anchor), ids[kept], scores[kept]))
    return pa.table(dict(zip(("anchor", "id", "score"), map(np.concatenate, zip(*found)))))


def open_windows(pairs: Iterable[tuple[Key, None]]) -> Iterator[tuple]:
    """Negatives of each positive, from keys in sorted order; holds at most POSITIVES open windows."""
    current, windows, opened = None, [], 0
    for (anchor, negated, is_negative, other), _ in pairs:
        if anchor != current:
            current, windows, opened = anchor, [], 0
        score = -negated
        if not is_negative and opened < POSITIVES:
            windows.append([other, score, 0])
            opened += 1
        elif is_negative:
            windows = [w for w in windows if w[2] < NEGATIVES and LOWEST_PERCENT * w[1] <= 100 * score]
            for window in windows:
                if score <= window[1]:
                    window[2] += 1
                    yield anchor, window[0], window[2], other, window[1], score


def mine_hard_negatives(vectors: DataFrame, anchors: str, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each row that the SQL condition ``anchors`` names, its nearest rows of the same label, each with hard negatives.

    An anchor's positives are the POSITIVES other rows of its label with the greatest inner products.  A positive's
    negatives are the NEGATIVES first rows of other labels whose score is at most the positive's and at least
    LOWEST_PERCENT of it.  Scores are exact; ties go to the smaller id.

    Rows without an id or a label take no part, nor do vectors that are null or hold a null or non-finite component.  Of
    rows that share an id, the one with the greatest label and vector counts.  Anchors without positives, and positives
    without negatives, have no rows.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    chosen = F.coalesce(F.expr(anchors), F.lit(False))
    usable = (vectors.select(F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"), chosen.alias("chosen"))
              .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite))
    rows = written(usable.groupBy("id").agg(F.max(F.struct("label", "vector", "chosen")).alias("row")).select("id", "row.*"), "negative-rows")
    total, queries = rows.agg(F.count("*"), F.count_if("chosen")).first()
    slices, blocks = (max(1, -(-count // size)) for count, size in ((total, BLOCK_ROWS), (queries, ANCHOR_ROWS)))

    def dealt(parts: int):
        return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")

    def each(parts: int):
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    columns = ["id", "label", "vector", "is_anchor", "scores"]
    others = rows.withColumns({"is_anchor": F.lit(False), "scores": F.lit(None).cast("array<long>")}).select(
        *columns, dealt(slices).alias("slice"), each(blocks).alias("block"))

    def compared(asking: DataFrame) -> DataFrame:
        """Every block of anchors against every slice of the rows, each pair of them in a group of its own."""
        asked = asking.withColumn("is_anchor", F.lit(True)).select(*columns, each(slices).alias("slice"), dealt(blocks).alias("block"))
        return others.unionByName(asked).groupBy("slice", "block").applyInArrow(_compare, "anchor long, id long, score long")

    asking = rows.where("chosen")
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    positives = written(compared(asking.withColumn("scores", F.lit(None).cast("array<long>")))
                        .withColumn("n", F.row_number().over(order)).where(F.col("n") <= POSITIVES).drop("n"), "negative-positives")
    scores = positives.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("score").alias("scores"))
    negatives = compared(asking.join(scores, "id"))

    keys = positives.withColumn("is_negative", F.lit(False)).unionByName(negatives.withColumn("is_negative", F.lit(True)))
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (keys.rdd.map(lambda row: ((row.anchor, -row.score, row.is_negative, row.id), None))
                   .repartitionAndSortWithinPartitions(partitions, lambda key: zlib.crc32(str(key[0]).encode())))
    return rows.sparkSession.createDataFrame(ordered.mapPartitions(open_windows), SCHEMA)

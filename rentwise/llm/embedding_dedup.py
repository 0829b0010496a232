"""Near-duplicate vectors: spherical k-means cells, blocked cosine products inside each cell.

Cells only decide where a pair is compared, never whether: a vector is compared in its own cell, and is also sent as a
guest to every cell whose border lies within the threshold's angle, so no pair is lost at a border.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.common import connected_components, written

SAMPLE_ROWS = 20_000  # bound of the sample on which the centres are fitted
CELL_ROWS = 2_000  # vectors of one label per cell aimed at
MAX_CELLS = 1_024
BLOCK_ROWS = 4_000  # a larger cell is compared in blocks of this many vectors
SLACK = 1e-6  # widens the borders for rounding


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Unit rows, in double precision, of vectors with equally many components."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps very small and very large vectors in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(points: np.ndarray, cells: int, rounds: int = 10, seed: int = 7) -> np.ndarray:
    """Unit centres that maximise the cosine to the nearest centre; ``points`` are unit rows."""
    centres = points[np.random.default_rng(seed).choice(len(points), min(cells, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(points @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    return np.unique(centres, axis=0)


def _fit(vectors: DataFrame) -> dict[tuple[object, int], np.ndarray]:
    """Centres for each label and vector length with more rows than one cell should hold.

    Fitted on at most SAMPLE_ROWS vectors picked by hash.  There are at most about MAX_CELLS centres in all.
    """
    length = F.size("vector").alias("length")
    kinds = written(vectors.groupBy("label", length).agg(F.count("*").alias("n")), "embedding-kinds")
    per_cell = max(CELL_ROWS, (kinds.agg(F.sum("n")).first()[0] or 0) // MAX_CELLS)
    large = kinds.where(F.col("n") > per_cell)
    sample = (vectors.withColumn("length", length).join(F.broadcast(large), ["label", "length"])
              .orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("label", "length", "n", "vector").toArrow().combine_chunks())
    centres = {}
    for label, size, rows in {tuple(row.values()) for row in sample.select(["label", "length", "n"]).to_pylist()}:
        own = sample.filter((pc.field("label") == label) & (pc.field("length") == size))
        centres[label, size] = spherical_kmeans(_matrix(own["vector"].combine_chunks()), -(-rows // per_cell))
    return centres


def _assign(batches, centres, threshold):
    """Each vector in its own cell, and as a guest wherever a vector linked to it may be at home."""
    reach = np.sqrt(max(0.0, 1 - threshold ** 2)) + SLACK

    def dealt(rows, cell, at_home):
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array(cell.astype(np.int32)), pa.array(at_home)],
                                          ["id", "copies", "label", "vector", "cell", "at_home"])

    for batch in batches:
        lengths, labels = np.diff(batch.column("vector").offsets.to_numpy()), batch.column("label")
        single = np.ones(len(lengths), bool)  # labels that fit into one cell
        for (label, size), middle in centres.items():
            own = (lengths == size) & pc.equal(labels, label).to_numpy(zero_copy_only=False)
            if not own.any():
                continue
            single &= ~own
            part = batch.take(pa.array(np.flatnonzero(own)))
            closeness = _matrix(part.column("vector")) @ middle.T
            home = np.argmax(closeness, axis=1)
            apart = np.sqrt(np.maximum(0, 2 - 2 * middle @ middle.T))
            lag = closeness[np.arange(len(home)), home][:, None] - closeness
            row, cell = np.nonzero(lag <= apart[home] * reach + SLACK)
            yield dealt(part.take(pa.array(row)), cell, home[row] == cell)
        rest = batch.take(pa.array(np.flatnonzero(single)))
        yield dealt(rest, np.zeros(len(rest), np.int32), np.ones(len(rest), bool))


def _compare(table: pa.Table, threshold: float) -> pa.Table:
    """Links of the vectors at home in one block with all vectors of another: how many rows, and one near vector."""
    ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
    query, other = table["is_query"].to_numpy(), table["is_other"].to_numpy()
    empty = table.schema.empty_table().select(["id"])
    if not query.any() or not other.any():
        return pa.table({"id": empty["id"], "links": pa.array([], pa.int64()), "root": empty["id"]})
    points = _matrix(table["vector"].combine_chunks())
    near = points[query] @ points[other].T >= threshold
    near &= ids[query][:, None] != ids[other][None, :]
    links = near @ copies[other]
    # Group the links of this block: repeatedly take over the smallest root among the vectors linked to.
    root, q, o = np.arange(len(ids)), np.flatnonzero(query), np.flatnonzero(other)
    a, b = np.nonzero(near)
    a, b = q[a], o[b]
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(root, shorter := root[root]):
            root = shorter
    # A guest's own link to its root is told by this block alone, so guests are returned too (without counts).
    count = np.zeros(len(ids), np.int64)
    count[q] = links
    told = (count > 0) | (root != np.arange(len(ids)))
    return pa.table({"id": ids[told], "links": count[told], "root": ids[root[told]]})


def embedding_links(vectors: DataFrame, threshold: float, vec_id: str = "vec_id", vector: str = "embedding",
                    label: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (smallest id reachable, itself
    included) and ``kept`` (the one representative per group), one row per input row; other columns are ignored.
    A null label links with nothing, and neither does a vector that is null, empty, zero or holds a null or a
    non-finite component.  Vectors of different lengths never link.  Equal vectors are compared once and counted as
    often as they occur.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = written(vectors.select(F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
                   .withColumn("usable", F.coalesce(F.col("label").isNotNull() & finite
                                                    & F.exists("vector", lambda x: x != 0), F.lit(False)))
                   # Two hashes with different seeds name a vector's value.
                   .withColumn("key1", F.xxhash64("label", "vector"))
                   .withColumn("key2", F.xxhash64(F.lit(1), "label", "vector")), "embedding-rows")
    usable = rows.where("usable")
    classes = written(usable.groupBy("key1", "key2").agg(F.min("id").alias("id"), F.count("*").alias("copies"),
                                                         F.first("label").alias("label"), F.first("vector").alias("vector")),
                      "embedding-classes")
    centres = _fit(classes)
    assigned = written(classes.select("id", "copies", "label", "vector").mapInArrow(
        lambda batches: _assign(batches, centres, threshold),
        classes.select("id", "copies", "label", "vector", F.lit(0).alias("cell"), F.lit(True).alias("at_home")).schema),
        "embedding-cells")
    keys = ["label", F.size("vector").alias("length"), "cell"]
    sizes = assigned.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = (assigned.withColumn("length", F.size("vector")).join(written(sizes, "embedding-sizes"), ["label", "length", "cell"])
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")))
    # Every pair (i, j) of blocks is a group of its own: queries of block i against all vectors of block j.
    each = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    queries = dealt.where("at_home").withColumn("against", each).withColumn("is_query", F.lit(True)) \
        .withColumn("is_other", F.col("block") == F.col("against"))
    others = dealt.withColumn("from", each).where("NOT (at_home AND from = block)") \
        .withColumn("against", F.col("block")).withColumn("block", F.col("from")).drop("from") \
        .withColumn("is_query", F.lit(False)).withColumn("is_other", F.lit(True))
    pairs = queries.unionByName(others).select("label", "length", "cell", "block", "against", "id", "copies", "vector",
                                               "is_query", "is_other")
    found = written(pairs.groupBy("label", "length", "cell", "block", "against").applyInArrow(
        lambda table: _compare(table, threshold), "id long, links long, root long"), "embedding-links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), "embedding-components")
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = written(classes.join(linked, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
                     .select("key1", "key2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                             F.coalesce("component", "id").alias("component_id")), "embedding-groups")
    alone = rows.where("NOT usable").select(F.col("id").alias(vec_id), F.lit(0).cast("long").alias("n_links"),
                                            F.col("id").alias("component_id"))
    together = usable.join(result, ["key1", "key2"]).select(F.col("id").alias(vec_id), "n_links", "component_id")
    return together.unionByName(alone).withColumn("kept", F.col(vec_id) == F.col("component_id"))

import math
import random

import numpy as np

from rentwise.llm import embedding_dedup
from rentwise.llm.embedding_dedup import embedding_links
from tests.llm.util import smallest_reachable


def brute_force(rows, threshold):
    def usable(v, label):
        return label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)

    units = {i: (np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float)), label)
             for i, v, label in rows if usable(v, label)}
    links = [(a, b) for a in units for b in units if a != b and units[a][1] == units[b][1]
             and len(units[a][0]) == len(units[b][0]) and units[a][0] @ units[b][0] >= threshold]
    components = smallest_reachable([i for i, _, _ in rows], links)
    counts = {i: 0 for i, _, _ in rows}
    for a, _ in links:
        counts[a] += 1
    return {i: (counts[i], components[i], components[i] == i) for i in counts}


def test_links_equal_brute_force(spark, monkeypatch):
    # Small cells and blocks, so that borders and block pairs occur on few rows.
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 40)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(1)
    rows = []
    for _ in range(60):
        centre = rng.normal(size=12)
        for _ in range(rng.integers(1, 14)):
            rows.append([(centre + rng.normal(size=12) * rng.choice([0, 0.1, 0.25])).tolist(), int(rng.integers(0, 2))])
    rows += [[None, 1], [[], 1], [[0.0] * 12, 1], [[float("nan")] * 12, 1], [[None] + [1.0] * 11, 1],
             [[float("inf")] + [1.0] * 11, 0], [[1.0] * 12, None], [[1.0] * 12, None], [[1.0] * 5, 1], [[1.0] * 5, 1]]
    ids = random.Random(2).sample(range(5000), len(rows))
    rows = [(i, v, label) for i, (v, label) in zip(ids, rows)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "'x' AS kept", "1 AS cell")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_links(frame, 0.93).collect()}
    assert found == brute_force(rows, 0.93)


def test_table_equals_brute_force(spark, data_dir):
    frame = spark.read.parquet(str(data_dir / "sf0.01" / "embeddings.parquet"))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_links(frame, 0.93).collect()}
    assert found == brute_force([tuple(r) for r in frame.select("vec_id", "embedding", "label").collect()], 0.93)


def test_empty_table(spark):
    assert embedding_links(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), 0.93).collect() == []

"""SimHash near-duplicates, found with a hierarchical index over fingerprints in Gray order.

Every fingerprint is filed once per way of choosing three of its blocks as a prefix; two fingerprints within the
distance agree on at least three blocks, so they share a bucket somewhere.  A bucket's fingerprints are sorted by
Gray rank, where neighbours differ little.  Runs that share a longer prefix form the nodes of a tree; a node keeps the
bits that all its members share and its parent's do not.  A search adds up the differences to these bits on the way
down and leaves a whole group as soon as they exceed the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.llm.common import connected_components, written

SEED = 42
LEVELS = (40, 48, 56, 64)  # prefix bits of the tree's nodes below a bucket
FRONTIER = 1 << 20  # pairs of query and node that are examined at once
BLOCK_ROWS = 1 << 17  # fingerprints of a bucket that are compared with as many others at once
GROUP = ("filing", "bucket", "low", "high")  # what is searched together: a bucket, or two blocks of a large one


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of word shingles (ASCII letters in lower case, repeats included); 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    size, joined = min(shingle_words, len(words)), b" ".join(words)
    spans = zip((ends - lengths)[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        octets = hashes[part:part + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column | str, shingle_words: int) -> Column:
    """SimHash fingerprint (long, the 64 bits as a signed number) of a text column; 0 for null."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint_of(text.as_py(), shingle_words) for text in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return fingerprints(text)


def _filings(max_distance: int) -> list[tuple[list[tuple[int, int]], int]]:
    """For each choice of three prefix blocks: all blocks (offset, width) in filing order, and the prefix's bits."""
    count = max_distance + 3
    edges = [64 * i // count for i in range(count + 1)]
    blocks = [(low, high - low) for low, high in zip(edges, edges[1:])]
    return [([blocks[i] for i in chosen] + [b for i, b in enumerate(blocks) if i not in chosen],
             sum(blocks[i][1] for i in chosen)) for chosen in combinations(range(count), 3)]


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each codeword in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _file(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """One row per fingerprint and filing: filing, bucket, Gray rank, document."""
    for batch in batches:
        prints = batch.column(0).to_numpy().view(np.uint64)
        for number, (blocks, prefix) in enumerate(_filings(max_distance)):
            code = np.zeros(len(prints), np.uint64)
            for low, width in blocks:
                code = (code << np.uint64(width)) | ((prints >> np.uint64(low)) & np.uint64((1 << width) - 1))
            rank = _gray_rank(code)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(prints), number, np.int32)), pa.array((rank >> np.uint64(64 - prefix)).view(np.int64)),
                 pa.array(rank.view(np.int64)), batch.column(1)], ["filing", "bucket", "rank", "doc"])


class _Index:
    """Tree over sorted fingerprints; ``starts`` marks the first of each bucket."""

    def __init__(self, codes: np.ndarray, ranks: np.ndarray, new_bucket: np.ndarray):
        self.codes, self.levels, self.root = codes, [], np.arange(len(codes))
        self.bucket = np.cumsum(new_bucket) - 1
        parent_first, parent_shared = None, None
        for bits in (0, *LEVELS):
            new = new_bucket.copy()
            if bits:
                prefix = ranks >> np.uint64(64 - bits)
                new[1:] |= prefix[1:] != prefix[:-1]
            first = np.flatnonzero(new)
            every, some = np.bitwise_and.reduceat(codes, first), np.bitwise_or.reduceat(codes, first)
            shared, fresh = ~(every ^ some), ~(every ^ some)
            if parent_first is not None:
                parent = np.searchsorted(parent_first, first, "right") - 1
                fresh = shared & ~parent_shared[parent]
                self.levels[-1]["child"] = np.searchsorted(first, np.append(parent_first, len(codes)))
            self.levels.append({"fresh": fresh, "value": every, "last": np.append(first[1:], len(codes)) - 1})
            parent_first, parent_shared = first, shared

    def link(self, max_distance: int) -> np.ndarray:
        """For each fingerprint one member of its group of linked fingerprints (the same for the whole group)."""
        queries = np.arange(len(self.codes))
        self._descend(0, queries, self.bucket, np.zeros(len(queries), np.uint8), max_distance)
        return self.root

    def _descend(self, depth, query, node, differences, most) -> None:
        if depth == len(self.levels) - 1:
            self._join(query, node)
            return
        child, below = self.levels[depth]["child"], self.levels[depth + 1]
        counts = child[node + 1] - child[node]
        ends = np.cumsum(counts)
        begin = 0
        while begin < len(query):
            end = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + FRONTIER, "right")))
            many = counts[begin:end]
            offsets = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            q, n = np.repeat(query[begin:end], many), np.repeat(child[node[begin:end]], many) + offsets
            later = below["last"][n] > q  # each pair is examined from its first member
            q, n, sofar = q[later], n[later], np.repeat(differences[begin:end], many)[later]
            sofar = sofar + np.bitwise_count((self.codes[q] ^ below["value"][n]) & below["fresh"][n])
            near = sofar <= most
            self._descend(depth + 1, q[near], n[near], sofar[near], most)
            begin = end

    def _join(self, left, right) -> None:
        while len(left):
            a, b = self.root[left], self.root[right]
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(self.root, shorter := self.root[self.root]):
                self.root = shorter


def _links(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that connect the near fingerprints of every group; rows come sorted by group and rank."""
    def search(rows):
        *group, ranks, docs = rows
        new = np.ones(len(docs), bool)
        new[1:] = np.any([key[1:] != key[:-1] for key in group], axis=0)
        shared = ~new | ~np.append(new[1:], True)  # groups of one fingerprint have nothing to compare
        if not shared.any():
            return
        ranks, docs, new = ranks[shared].view(np.uint64), docs[shared], new[shared]
        root = _Index(ranks ^ (ranks >> np.uint64(1)), ranks, new).link(max_distance)
        linked = root != np.arange(len(root))
        if linked.any():
            yield pa.RecordBatch.from_arrays([pa.array(docs[linked]), pa.array(docs[root[linked]])], ["a", "b"])

    held = None
    for batch in batches:
        rows = [column.to_numpy() for column in batch.columns]
        rows = rows if held is None else [np.concatenate(pair) for pair in zip(held, rows)]
        if not len(rows[0]):
            continue
        last = np.all([key == key[-1] for key in rows[:len(GROUP)]], axis=0)  # this group may go on in the next batch
        held = [column[last] for column in rows]
        yield from search([column[~last] for column in rows])
    if held is not None:
        yield from search(held)


def _grouped(filed: DataFrame) -> DataFrame:
    """Filed fingerprints with their GROUP: every bucket is one, and in a large one every pair of its blocks.

    Two fingerprints of a bucket always meet in some group, and none holds much more than twice BLOCK_ROWS.
    """
    large = (filed.groupBy("filing", "bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
             .where("blocks > 1"))
    # Large buckets grow in number with the corpus; the join splits their rows when they are skewed.
    dealt = filed.join(written(large, "simhash-large-buckets").hint("merge"), ["filing", "bucket"], "left")
    blocks = F.coalesce("blocks", F.lit(1))
    other = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    paired = dealt.select("filing", "bucket", "rank", "doc", F.pmod(F.xxhash64("doc"), blocks).cast("int").alias("block"), other)
    return paired.select("filing", "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                         "rank", "doc")


def simhash_groups(docs: DataFrame, shingle_words: int, max_distance: int, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are connected by links of at most ``max_distance`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id`` (smallest id reachable, itself included), one row
    per input row; other columns of ``docs`` are ignored.  Texts without words have fingerprint 0 and link like any
    other; a null text counts as empty.  Equal fingerprints are one node of the search, so copies cost nothing there.  A row
    without an id gets the component of the rows with its fingerprint, null if none of them has an id.
    """
    prints = written(docs.select(F.col(doc_id).alias("doc_id"), simhash(text, shingle_words).alias("fingerprint")),
                     "simhash-fingerprints")
    nodes = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-nodes")
    filed = nodes.where("first IS NOT NULL").mapInArrow(lambda batches: _file(batches, max_distance), "filing int, bucket long, rank long, doc long")
    # Ranks are unsigned: within a bucket the top bits agree except the first, which the bucket column orders.
    ordered = _grouped(filed).repartition(*GROUP).sortWithinPartitions(*GROUP, "rank")
    links = ordered.mapInArrow(lambda batches: _links(batches, max_distance), "a long, b long")
    groups = connected_components(links, "simhash-links")
    of_print = written(nodes.join(groups, F.col("first") == F.col("node"), "left")
                       .select("fingerprint", F.coalesce("component", "first").alias("component_id")), "simhash-groups")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")

"""Removal of passages that an earlier document already holds, located with Aho-Corasick automata.

1. A window of words is represented by its smallest phrase (by hash), so equal windows share it wherever they stand.
   Phrases of one document only rule out most windows at little cost.
2. The remaining windows are counted; those of several documents are confirmed, and belong to the earliest one.
3. The documents are dealt into shards.  Each shard receives the confirmed passages that its documents may repeat,
   compiles their phrases into one automaton, and streams its documents through it to locate every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.common import written

PHRASE_WORDS = 12
SHARD_CHARS = 8 << 20  # text per shard, which bounds its automaton
PIECE_WINDOWS = 64  # confirmed passages travel in pieces of so many windows
BLOCK_BYTES = 1 << 20  # text whose words are hashed at once
BASE = np.uint64(0x9E3779B97F4A7C15)
BLANKS = bytes.maketrans(b"\t\n\v\f\r", b"     ")
FIRST_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)  # of eight, by their number
LONG_WORD = 64  # bytes; longer words are hashed one by one
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class _Words:
    """Words of several texts in one row, with hashes of all runs of consecutive words.

    ``joined`` has one space before each word and one at the end.  Word ``i`` ends before ``ends[i]``; the words of text
    ``t`` are those from ``first[t]`` to ``first[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        parts = [(text or "").encode() for text in texts.to_pylist()]
        joined = np.frombuffer(b" ".join([b"", *parts, b""]).translate(BLANKS), np.uint8)
        blank = joined == ord(" ")
        edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        self.first = np.searchsorted(edges[::2], np.cumsum([1, *(len(part) + 1 for part in parts)]))
        self.lengths = edges[1::2] - edges[::2]
        self.ends = np.cumsum(self.lengths + 1)
        self.joined = joined[np.append(True, ~(blank[1:] & blank[:-1]))]

    @cached_property
    def sums(self) -> np.ndarray:
        """Running sum of the words' hashes, each times a power of its place."""
        starts, count = self.ends - self.lengths, len(self.ends)
        padded = np.append(self.joined, np.zeros(8, np.uint8))
        eights = np.ndarray(len(self.joined), "<u8", padded, strides=(1,))
        hashes, left = _mixed(self.lengths.astype(np.uint64)), np.arange(count)
        for done in range(0, LONG_WORD, 8):
            left = left[self.lengths[left] > done]
            hashes[left] = _mixed(hashes[left] ^ (eights[starts[left] + done] & FIRST_BYTES[np.minimum(self.lengths[left] - done, 8)]))
        for word in np.flatnonzero(self.lengths > LONG_WORD).tolist():
            hashes[word] = xxhash.xxh64_intdigest(self.joined[starts[word]:self.ends[word]])
        powers = np.cumprod(np.append(np.uint64(1), np.full(count, BASE)), dtype=np.uint64)
        return np.append(np.uint64(0), np.cumsum(hashes * powers[:count], dtype=np.uint64))

    @cached_property
    def backwards(self) -> np.ndarray:
        return np.cumprod(np.append(np.uint64(1), np.full(len(self.ends), np.uint64(pow(int(BASE), -1, 1 << 64)))), dtype=np.uint64)

    def runs(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on, also where they go on into the next text."""
        count = max(0, len(self.sums) - size)
        return _mixed((self.sums[size:] - self.sums[:count]) * self.backwards[:count])

    def phrases(self, window: int) -> np.ndarray:
        """For each run of ``window`` words the smallest hash among its phrases."""
        least, size, wanted = self.runs(PHRASE_WORDS), 1, window - PHRASE_WORDS + 1
        while size < wanted:
            step = min(size, wanted - size)
            least, size = np.minimum(least[:-step], least[step:]), size + step
        return least

    def windows(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and text of every window that lies in one text."""
        counts = np.diff(self.first)
        text = np.repeat(np.arange(len(counts)), counts)
        at = np.flatnonzero(np.arange(window, len(text) + window) <= self.first[1:][text])
        return at, text[at]


def words_of(text: str | None) -> list[bytes]:
    """Words between spaces, tabs and line ends."""
    return (text or "").encode().split()


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return changed


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values stand in an ordered array."""
    return np.searchsorted(ordered, values, "right") > np.searchsorted(ordered, values)


def _blocks(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with equal keys and about ``BLOCK_BYTES`` of text, or one longer text."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.fill_null(pc.binary_length(batch["words"]), 0).to_numpy().astype(np.int64)
            starts = np.flatnonzero(_changes(np.cumsum(sizes) // BLOCK_BYTES, *(batch[key].to_numpy() for key in keys))).tolist()
            for start, end in pairwise([*starts, batch.num_rows]):
                yield batch.slice(start, end - start)


def _phrases(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        words = _Words(block["words"])
        at, text = words.windows(window)
        phrases = words.phrases(window)[at]
        new = _changes(phrases, text)  # neighbours mostly share their phrase, so few are left to be sorted
        phrases, text = phrases[new], text[new]
        order = np.lexsort((phrases, text))
        order = order[_changes(phrases[order], text[order])]
        yield pa.RecordBatch.from_arrays([_signed(phrases[order]), block["doc"].take(pa.array(text[order]))], ["phrase", "doc"])


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """``win``, ``doc`` and ``place`` of every window whose phrase several documents have."""
    for block in _blocks(batches):
        words = _Words(block["words"])
        at, text = words.windows(window)
        least = words.phrases(window)[at]
        new = _changes(least)
        shared = _among(least[new], np.sort(block["phrases"].flatten().to_numpy().view(np.uint64)))[np.cumsum(new) - 1]
        at, text = at[shared], text[shared]
        yield pa.RecordBatch.from_arrays([_signed(words.runs(window)[at]), block["doc"].take(pa.array(text)),
                                          pa.array((at - words.first[text]).astype(np.int32))], ["win", "doc", "place"])


def _pieces(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The words of every piece of a passage that a shard needs, with the document it belongs to."""
    for batch in batches:
        for doc, text, needed in zip(*batch.columns):
            words, needed = words_of(text.as_py()), needed.as_py()
            texts = {piece: b" ".join(words[piece * PIECE_WINDOWS:(piece + 1) * PIECE_WINDOWS + window - 1]).decode()
                     for piece in {n["piece"] for n in needed}}
            yield pa.RecordBatch.from_arrays([pa.array([n["shard"] for n in needed], pa.int32()), pa.array(np.zeros(len(needed), np.int32)),
                                              pa.array([doc.as_py()] * len(needed), pa.int64()), pa.array([texts[n["piece"]] for n in needed])],
                                             ["shard", "kind", "doc", "words"])


class _Shard:
    """The passages of a shard: an automaton over their phrases, and the earliest document of each of their windows."""

    def __init__(self, window: int):
        self.window, self.automaton, self.found, self.ready = window, ahocorasick.Automaton(ahocorasick.STORE_LENGTH), [], False

    def add(self, docs: np.ndarray, words: _Words) -> None:
        at, text = words.windows(self.window)
        runs = words.runs(PHRASE_WORDS)
        phrases = np.flatnonzero(_among(runs, np.unique(words.phrases(self.window)[at])))
        phrases = phrases[np.unique(runs[phrases], return_index=True)[1]]
        joined = words.joined.tobytes().decode("latin-1")  # a character for each byte
        for start, end in zip((words.ends - words.lengths)[phrases].tolist(), words.ends[phrases + PHRASE_WORDS - 1].tolist()):
            self.automaton.add_word(joined[start - 1:end + 1])
        self.found.append((words.runs(self.window)[at], docs[text]))

    def repeated(self, docs: np.ndarray, words: _Words) -> np.ndarray:
        """Which words of some documents are covered by a window that an earlier document holds."""
        if not self.ready:
            self.automaton.make_automaton()
            wins, owners = (np.concatenate(c) for c in zip(*self.found))
            order = np.lexsort((owners, wins))
            order = order[_changes(wins[order])]
            self.wins, self.owners, self.ready = wins[order], owners[order], True
        edges = np.zeros(len(words.ends) + 1, np.int64)
        ends = np.fromiter((end for end, _ in self.automaton.iter(words.joined.tobytes().decode("latin-1"))), np.int64)
        if len(ends):
            # The space behind a phrase tells at which word it ends, and so which windows hold it.
            last = np.searchsorted(words.ends, ends)
            near = np.zeros(len(words.ends) + 1, np.int64)
            np.add.at(near, np.maximum(last - self.window + 1, 0), 1)
            np.add.at(near, last - PHRASE_WORDS + 2, -1)
            at, text = words.windows(self.window)
            held = np.cumsum(near)[at] > 0
            at, text = at[held], text[held]
            own = words.runs(self.window)[at]
            place = np.minimum(np.searchsorted(self.wins, own), len(self.wins) - 1)
            at = at[(self.wins[place] == own) & (self.owners[place] < docs[text])]
            np.add.at(edges, at, 1)
            np.add.at(edges, at + self.window, -1)
        return np.cumsum(edges)[:-1] > 0


def _locate(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by shard, passages before documents."""
    current, passages = None, None
    for block in _blocks(batches, "shard", "kind"):
        shard, kind, words = block["shard"][0].as_py(), block["kind"][0].as_py(), _Words(block["words"])
        docs = pc.fill_null(block["doc"], np.iinfo(np.int64).min).to_numpy()  # no document is earlier than one without id
        if shard != current:
            current, passages = shard, _Shard(window)
        if kind == 0:
            passages.add(docs, words)
            continue
        gone = passages.repeated(docs, words) if passages.found else np.zeros(len(words.ends), bool)
        sizes = words.lengths + 1
        left = words.joined[:-1][np.repeat(~gone, sizes)].tobytes()
        removed, places = (np.append(0, np.cumsum(c))[words.first] for c in (gone, sizes * ~gone))
        texts = [left[start + 1:end].decode() for start, end in pairwise(places.tolist())]
        yield pa.RecordBatch.from_arrays([block["doc"], pa.array(np.diff(words.first)), pa.array(np.diff(removed)), pa.array(texts, pa.string())],
                                         ["doc_id", "n_words", "n_removed", "text"])


def _written(df: DataFrame, name: str) -> DataFrame:
    """As ``written``, but Spark deletes the shuffled texts as soon as they are used, not when it next collects garbage."""
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        return written(df, name)
    finally:
        conf.set(FREE_SHUFFLES, before)


def remove_repeated_passages(docs: DataFrame, window: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word that lies in a run of ``window`` words which also stands in a document of smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and the ``text`` left (words joined by one space), one row per input
    row.  All repeats are judged on the texts as given.  A null text counts as empty; a text of fewer words than a
    window keeps them all; repeats within one document stay.  Rows that share an id count as one document; a row without
    one has no place in the order, so it keeps its words and no other row loses any to it.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("words"))
    chars = rows.agg(F.sum(F.length("words"))).first()[0] or 0
    shards = -(-chars // SHARD_CHARS) or 1

    def shard(doc):
        return F.pmod(F.xxhash64(doc), F.lit(shards)).cast("int").alias("shard")

    phrases = _written(rows.where("doc IS NOT NULL").mapInArrow(lambda batches: _phrases(batches, window), "phrase long, doc long"), "passage-phrases")
    shared = _written(phrases.groupBy("phrase").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b").select("phrase"),
                     "passage-shared-phrases")
    hits = phrases.join(shared, "phrase").groupBy("doc").agg(F.collect_list("phrase").alias("phrases"))
    windows = (rows.join(_written(hits, "passage-hits").hint("merge"), "doc").select("doc", "words", "phrases")
               .mapInArrow(lambda batches: _windows(batches, window), "win long, doc long, place int"))
    confirmed = (windows.withColumn("shard", shard("doc")).groupBy("win")
                 .agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.min_by("place", "doc").alias("place"),
                      F.collect_set("shard").alias("shards")).where("first < last"))
    piece = F.floor(F.col("place") / PIECE_WINDOWS).cast("int").alias("piece")
    needed = _written(confirmed.select(F.col("first").alias("doc"), piece, F.explode("shards").alias("shard")).distinct()
                     .groupBy("doc").agg(F.collect_list(F.struct("shard", "piece")).alias("needed")), "passage-pieces")
    schema = "shard int, kind int, doc long, words string"
    pieces = (rows.join(needed.hint("merge"), "doc").select("doc", "words", "needed")
              .mapInArrow(lambda batches: _pieces(batches, window), schema))
    stream = pieces.unionByName(rows.select(shard(F.coalesce("doc", F.xxhash64("words"))), F.lit(1).alias("kind"), "doc", "words"))
    return (stream.repartition(shards, "shard").sortWithinPartitions("shard", "kind")
            .mapInArrow(lambda batches: _locate(batches, window), "doc_id long, n_words long, n_removed long, text string"))

"""Benchmark decontamination: latent semantic search for passages, then a word-by-word check.

Every document is read once into numbers of the benchmark's words, and cut into overlapping passages.  Their TF-IDF
vectors are reduced by a randomised SVD of all passages, whose products are summed in Spark.  Passages close to an item
in that space are candidates; the longest common subsequence of words and a look for the item's answer decide.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.common import written

CHUNK_WORDS = 25  # a passage is two neighbouring chunks, so it shares half its words with the next
COMMON_SHARE = 0.003  # words in more than this share of the chunks say nothing about an item
RAREST = 8  # but each item keeps this many of its rarest words
DIMENSIONS = 64
SPARE = 8  # further random directions that make the SVD accurate
COSINE = 0.45
COPIED = 0.6  # share of an item's telling words that a copy holds in their order
PARAPHRASED = 0.4  # share that, along with the answer, gives a paraphrase away
STRETCH_WORDS = 8  # words, at least, of a stretch that is looked for alone; it is half of a longer item
STRETCH_TELLING = 3  # telling words that a text has to share with it, unless it has nearly all its words
STRETCH_WHOLE = 0.8  # share of all its words that is enough with fewer telling ones
BLOCK = 1024  # passages, and pieces of items, compared at a time; all pairs in a block may be close
ANSWER_WORDS = 8  # an item without an answer of its own is asked for its last words
MAX_ITEMS = 100_000  # the benchmark's bound: it is held in every task

WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def common_subsequence(needle: list, hay: list) -> int:
    """Length of the longest common subsequence, one bit per word of ``needle``."""
    places: dict = {}
    for i, word in enumerate(needle):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(needle)) - 1
    for word in hay:
        match = row & places.get(word, 0)
        row = (row + match | row - match) & full
    return len(needle) - row.bit_count()


def stretches(words: list[int]) -> list[list[int]]:
    """Overlapping halves of an item, none shorter than STRETCH_WORDS; none for an item as short as that."""
    size = max(STRETCH_WORDS, (len(words) + 1) // 2)
    if size >= len(words):
        return []
    starts = {*range(0, len(words) - size, max(1, size // 4)), len(words) - size}
    return [words[start:start + size] for start in sorted(starts)]


def _few(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in parts of few rows, which bounds what numpy holds at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _numbered(batches: Iterator[pa.RecordBatch], vocabulary: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """``doc`` and ``ids``: the numbers of all its words, -1 for those outside the vocabulary."""
    for batch in _few(batches):
        found = [np.fromiter(map(vocabulary.get, words_of(text.as_py()), repeat(-1)), np.int32) for text in batch.column(1)]
        ends = np.cumsum([0, *map(len, found)])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(
            pa.array(ends, pa.int32()), pa.array(np.concatenate(found) if found else np.zeros(0, np.int32)))], ["doc", "ids"])


def _sums(matrix: np.ndarray, rows: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the matrix's rows over runs of ``rows``, which end before ``ends``; a few runs at a time stay in the cache."""
    sums = np.zeros((len(ends), matrix.shape[1]), matrix.dtype)
    for first in range(0, len(ends), 512):
        begin = ends[first - 1] if first else 0
        upto = np.append(0, ends[first:first + 512] - begin)
        running = np.cumsum(matrix[rows[begin:begin + upto[-1]]], axis=0)
        sums[first:first + 512] = np.diff(np.vstack([np.zeros_like(running[:1], shape=(1, matrix.shape[1])), running])[upto], axis=0)
    return sums


class _Passages:
    """Sparse word counts of all passages with a telling word: ``row`` of the text, ``number`` of the first chunk,
    ``sizes`` and the passages' ``terms`` one after another."""

    def __init__(self, lists: pa.Array, telling: np.ndarray):
        lengths, terms = np.diff(lists.offsets.to_numpy()), telling[lists.flatten().to_numpy()]
        chunks = -(-lengths // CHUNK_WORDS)
        first_word, first_chunk = np.cumsum(lengths) - lengths, np.cumsum(chunks) - chunks
        known = np.flatnonzero(terms >= 0)
        text = np.repeat(np.arange(len(lengths)), lengths)[known]
        number = (known - first_word[text]) // CHUNK_WORDS
        # Each chunk is the first half of its own passage and, unless it opens the text, the second half of the one before.
        chunk, second = first_chunk[text] + number, number > 0
        passage = np.concatenate([chunk, chunk[second] - 1])
        order = np.argsort(passage, kind="stable")
        self.terms = np.concatenate([terms[known], terms[known][second]])[order]
        kept, self.sizes = np.unique(passage, return_counts=True)
        self.row = np.searchsorted(first_chunk + chunks, kept, "right")
        self.number = kept - first_chunk[self.row]

    def times(self, weighted: np.ndarray) -> np.ndarray:
        """The passages' TF-IDF matrix times a matrix whose rows are weighted already."""
        return _sums(weighted, self.terms, np.cumsum(self.sizes))


def _by_passage(vectors: np.ndarray, targets: np.ndarray, piece_item: np.ndarray) -> Iterator[tuple[int, list[tuple[int, float]]]]:
    """For each passage close to an item, these items, each once with its greatest cosine; compares blocks of both sides."""
    found = []
    for start in range(0, len(targets), BLOCK):
        closeness = vectors @ targets[start:start + BLOCK].T
        passage, piece = np.nonzero(closeness >= COSINE)
        found.append((passage, piece_item[start + piece], closeness[passage, piece]))
    passage, item, cosine = map(np.concatenate, zip(*found))
    order = np.lexsort((cosine, item, passage))
    passage, item, cosine = passage[order], item[order], cosine[order]
    last = np.flatnonzero((np.diff(passage, append=-1) != 0) | (np.diff(item, append=-1) != 0))
    for number, rows in groupby(zip(passage[last].tolist(), item[last].tolist(), cosine[last].tolist()), itemgetter(0)):
        yield number, [row[1:] for row in rows]


def _chunk_counts(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """In how many passages each word occurs, and under term -1 the number of passages."""
    total, passages = np.zeros(words, np.int64), 0
    for batch in _few(batches):
        found = _Passages(batch.column(0), np.append(np.arange(words), -1))
        pairs = np.sort(np.repeat(np.arange(len(found.sizes)), found.sizes) * words + found.terms)
        total += np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] % words, minlength=words)
        passages += len(found.sizes)
    yield pa.RecordBatch.from_pydict({"term": pa.array(np.arange(-1, words), pa.int32()), "n": np.append(passages, total)})


def _summed(texts: DataFrame, product, height: int, width: int) -> np.ndarray:
    """Sum over all tasks of what ``product(lists, total)`` adds up, a matrix that does not grow with the corpus."""
    def partial(batches):
        total = np.zeros((height, width))
        for batch in _few(batches):
            product(batch.column(0), total)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(height, dtype=np.int32)), *map(pa.array, total.T.copy())],
                                         ["row", *(f"v{i}" for i in range(width))])

    columns = [f"v{i}" for i in range(width)]
    summed = (texts.select("ids").mapInArrow(partial, "row int, " + ", ".join(f"{c} double" for c in columns))
              .groupBy("row").agg(*(F.sum(c).alias(c) for c in columns)).orderBy("row").toArrow())
    return np.column_stack([summed[c].to_numpy() for c in columns]) if summed.num_rows else np.zeros((height, width))


def latent_space(texts: DataFrame, telling: np.ndarray, weights: np.ndarray, dimensions: int = DIMENSIONS, seed: int = 11) -> np.ndarray:
    """The leading right singular vectors (terms x dimensions) of all passages' TF-IDF matrix, by a randomised SVD."""
    width = min(dimensions + SPARE, len(weights))
    start = weights[:, None] * np.random.default_rng(seed).normal(size=(len(weights), width))

    def sketch(lists, total):
        found = _Passages(lists, telling)
        if len(found.terms):
            order = np.argsort(found.terms, kind="stable")
            passage = np.repeat(np.arange(len(found.sizes)), found.sizes)[order]
            counts = np.bincount(found.terms, minlength=len(weights))
            total += _sums(found.times(start), passage, np.cumsum(counts)) * weights[:, None]

    basis, _ = np.linalg.qr(_summed(texts, sketch, len(weights), width))
    weighted = weights[:, None] * basis

    def gram(lists, total):
        rows = _Passages(lists, telling).times(weighted)
        total += rows.T @ rows

    _, turned = np.linalg.eigh(_summed(texts, gram, width, width))
    return basis @ turned[:, ::-1][:, :dimensions]


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           item_id: str = "item_id", item: str = "text", answer: str | None = None) -> DataFrame:
    """Documents holding a copy or a paraphrase of a benchmark item, one row per document and item.

    Returns ``doc_id``, ``item_id``, ``cosine`` (in the latent space), ``shared`` (share of the item's telling words
    that the passage has in their order) and ``has_answer``.  A quoted or reworded half of an item counts as well.  ``answer`` names a benchmark column; without it, or where it is
    null, an item's last words stand for its answer.  Texts or items without words match nothing; those without an id
    are searched like any other and reported with a null.  The benchmark is a
    fixed list of at most MAX_ITEMS items, which does not grow with the corpus.
    """
    columns = [F.col(item_id).alias("id"), F.col(item).alias("t"), (F.col(answer) if answer else F.lit(None).cast("string")).alias("a")]
    listed = benchmark.select(*columns).limit(MAX_ITEMS + 1).collect()
    if len(listed) > MAX_ITEMS:
        raise ValueError(f"the benchmark has more than {MAX_ITEMS} items")
    items = [(row.id, words, words_of(row.a) or words[-ANSWER_WORDS:]) for row in listed if (words := words_of(row.t))]
    schema = "doc_id long, item_id long, cosine double, shared double, has_answer boolean"
    if not items:
        return docs.sparkSession.createDataFrame([], schema)
    names = sorted({word for _, words, solution in items for word in (*words, *solution)})
    vocabulary = {word: i for i, word in enumerate(names)}
    items = [(name, [vocabulary[w] for w in words], [vocabulary[w] for w in solution]) for name, words, solution in items]
    texts = written(docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("words"))
                    .mapInArrow(lambda batches: _numbered(batches, vocabulary), "doc long, ids array<int>"), "benchmark-words")

    counted = dict(texts.select("ids").mapInArrow(lambda batches: _chunk_counts(batches, len(names)), "term int, n long")
                   .groupBy("term").agg(F.sum("n")).collect())
    passages, rarity = counted.get(-1, 0), np.array([counted.get(i, 0) for i in range(len(names))])
    kept = set(np.flatnonzero(rarity <= COMMON_SHARE * passages).tolist())
    kept |= {word for _, words, _ in items for word in sorted(set(words), key=lambda w: (rarity[w], w))[:RAREST]}
    kept = np.array(sorted(kept))
    telling = np.full(len(names) + 1, -1)  # the last place answers for words outside the vocabulary
    telling[kept] = np.arange(len(kept))
    weights = np.log((1 + passages) / (1 + rarity[kept])) + 1
    space = (weights[:, None] * latent_space(texts, telling, weights)).astype(np.float32)

    def unit(matrix):
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        return matrix / np.where(norms > 0, norms, 1)

    def only_telling(words):
        terms = telling[words]
        return terms[terms >= 0].tolist()

    needles = [only_telling(words) for _, words, _ in items]
    halves = [[(half, rare) for half in stretches(words) if (rare := only_telling(half))] for _, words, _ in items]
    # Long items are searched by pieces no longer than a passage, and all by shorter ones, as a passage may hold half an item.
    pieces = [(n, telling[words[at:at + size]]) for n, (_, words, _) in enumerate(items)
              for size in {2 * CHUNK_WORDS, min(CHUNK_WORDS, (len(words) + 1) // 2)} for at in range(0, len(words), size)]
    targets = unit(np.array([space[terms[terms >= 0]].sum(axis=0) for _, terms in pieces]))
    piece_item = np.array([n for n, _ in pieces])

    # Telling words that a text has to share with an item, in any order, to match it in one way or another.
    needed = [min(PARAPHRASED * len(needle), *(COPIED * len(rare) for _, rare in parts)) if parts else PARAPHRASED * len(needle)
              for needle, parts in zip(needles, halves)]
    reaches = [max(CHUNK_WORDS, len(words)) for _, words, _ in items]  # what lies around a passage may hold the rest of an item

    def around(ids, number, reach):
        return ids[max(0, number * CHUNK_WORDS - reach):(number + 2) * CHUNK_WORDS + reach]

    def holds(part, terms, half, rare):
        """Whether half an item stands in one place of a text: its telling words, and all its words, as common ones say little."""
        wanted, size = set(rare), len(half) * 3 // 2
        marks = [place for place, term in enumerate(terms) if term in wanted]
        for start in range(0, len(part), max(1, len(half) // 2)):
            if bisect_left(marks, start + size) - bisect_left(marks, start) < COPIED * len(rare):
                continue
            shared = common_subsequence(rare, terms[start:start + size])
            needed = COPIED if shared >= STRETCH_TELLING else STRETCH_WHOLE
            if shared >= COPIED * len(rare) and common_subsequence(half, part[start:start + size].tolist()) >= needed * len(half):
                return True
        return False

    def confirmed(ids, number, item):
        """Share of the item's telling words around a passage, and whether its answer is there, if that is a match."""
        solution, part = items[item][2], around(ids, number, reaches[item])
        terms = telling[part].tolist()
        common = common_subsequence(needles[item], [term for term in terms if term >= 0])
        share = common / len(needles[item])
        # No half has more in common with the text than the whole item.
        quoted = share >= COPIED or any(common >= COPIED * len(rare) and holds(part, terms, half, rare) for half, rare in halves[item])
        if not quoted and share < PARAPHRASED:
            return None
        answered = common_subsequence(solution, part.tolist()) >= 0.8 * len(solution)
        return (share, answered) if quoted or answered else None

    def search(batches):
        for batch in _few(batches):
            docs, lists = batch.column(0), batch.column(1)
            offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            found, best = _Passages(lists, telling), {}
            vectors = unit(found.times(space))
            for start in range(0, len(vectors), BLOCK):
                for passage, close in _by_passage(vectors[start:start + BLOCK], targets, piece_item):
                    row, number = int(found.row[start + passage]), int(found.number[start + passage])
                    ids = values[offsets[row]:offsets[row + 1]]
                    near = set(only_telling(around(ids, number, max(reaches[item] for item, _ in close))))
                    for item, cosine in close:
                        # The order of words can only lower what they have in common.
                        if sum(map(near.__contains__, needles[item])) >= needed[item] and (match := confirmed(ids, number, item)):
                            best[row, item] = max(best.get((row, item), (0.0,)), (match[0], cosine, match[1]))
            rows = [(docs[row].as_py(), items[item][0], cosine, share, answered) for (row, item), (share, cosine, answered) in best.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.bool_()))], ["doc_id", "item_id", "cosine", "shared", "has_answer"])

    return texts.mapInArrow(search, schema)

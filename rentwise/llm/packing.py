"""Packing: documents' tokens into training sequences of one length, without padding.

Documents are dealt at random into groups of bounded size, each packed by itself.  A document longer than a sequence
fills sequences of its own; what remains of it is placed with the others by first-fit decreasing, where a tournament tree
over the free space of all sequences finds the first one with room.  Gaps that this leaves are filled by taking the
emptiest sequences of the group apart, and the last remainder goes into sequences whose lengths are powers of two.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.byte_bpe import token_ids

SEQUENCE_TOKENS = 1024
GROUP_CHARS = 8_000_000  # text per group aimed at; it bounds what a task holds, apart from a single text's length
ROW_CHARS = 64  # counted for every document on top of its text, so that groups of empty ones are bounded as well

Piece = tuple[int, int, int]  # document, its first token here, number of tokens


def first_fit_decreasing(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Place each piece, longest first, into the first sequence with room for it."""
    leaves = 1 << max(0, len(pieces) - 1).bit_length()
    free, sequences = [capacity] * (2 * leaves), [[] for _ in range(leaves)]
    for piece in sorted(pieces, key=lambda piece: -piece[2]):
        node = 1
        while node < leaves:  # the winner of each match is the sequence with more room; the first one that fits is wanted
            node *= 2
            node += free[node] < piece[2]
        sequences[node - leaves].append(piece)
        free[node] -= piece[2]
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return [sequence for sequence in sequences if sequence]


def fill(lengths: list[int], pieces: list[Piece]) -> list[list[Piece]]:
    """Deal the last of ``pieces`` out over sequences with room for ``lengths`` tokens, cut where one is full."""
    filled = []
    for room in lengths:
        filled.append(taken := [])
        while room:
            document, start, length = pieces.pop()
            used = min(room, length)
            taken.append((document, start, used))
            if used < length:
                pieces.append((document, start + used, length - used))
            room -= used
    return filled


def pack(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[list[Piece]]:
    """Sequences of pieces that hold every token of documents of these ``lengths`` once.

    Each sequence is full or as long as a power of two.
    """
    full = [[(i, start, capacity)] for i, n in enumerate(lengths) for start in range(0, n - capacity + 1, capacity)]
    rest = [(i, n - n % capacity, n % capacity) for i, n in enumerate(lengths) if n % capacity]
    packed = sorted(first_fit_decreasing(rest, capacity), key=lambda pieces: -sum(p[2] for p in pieces))
    held = [sum(p[2] for p in pieces) for pieces in packed]
    gaps = [capacity - tokens for tokens in held]
    # Take apart as few of the emptiest sequences as can fill the gaps of the others.
    above, below = [0, *accumulate(gaps)], [*accumulate(reversed(held), initial=0)][::-1]
    kept = max(k for k in range(len(packed) + 1) if below[k] >= above[k])
    loose = [piece for pieces in packed[kept:] for piece in pieces]
    for pieces, more in zip(packed, fill(gaps[:kept], loose)):
        pieces += more
    left = sum(piece[2] for piece in loose)
    powers = [capacity] * (left // capacity) + [1 << bit for bit in reversed(range(capacity.bit_length())) if left % capacity >> bit & 1]
    return full + packed[:kept] + fill(powers, loose)


def pack_documents(docs: DataFrame, ranks: bytes, special: dict[str, int] | None = None, end: int = 0, doc_id: str = "doc_id",
                   text: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack the tokens of every document, each followed by the id ``end``, into sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document before it), ``length``, ``ids`` (its token
    ids as little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in the
    sequence).  ``special`` maps texts of special tokens to their ids.  A null text counts as empty.  Rows that repeat a
    document, share its id or have none are packed like any other.
    """
    size = F.sum(F.coalesce(F.char_length(text), F.lit(0)) + ROW_CHARS)
    groups = max(1, -(-(docs.agg(size).first()[0] or 0) // GROUP_CHARS))

    def tokens(value: str | None) -> np.ndarray:
        parts = [(value or "", None)]
        for mark, number in (special or {}).items():
            parts = [(piece, number if i else before) for part, before in parts for i, piece in enumerate(part.split(mark))]
        ids = [a for part, before in parts for a in ([] if before is None else [[before]]) + [token_ids(part, ranks)]]
        return np.concatenate([*ids, [end]]).astype("<u4")

    def packed(table: pa.Table) -> pa.Table:
        ids = [tokens(value.as_py()) for value in table["text"]]
        group, rows = table["group"][0].as_py(), []
        for number, sequence in enumerate(pack([len(i) for i in ids], capacity)):
            offset = 0
            for document, start, length in sequence:
                rows.append((document, start, length, ids[document][start:start + length].tobytes(), len(ids[document]),
                             group << 32 | number, offset))
                offset += length
        document, start, length, data, total, sequence, offset = zip(*rows)
        return pa.table({"doc_id": table["doc_id"].take(pa.array(document)), "start": pa.array(start, pa.int64()),
                         "length": pa.array(length, pa.int64()), "ids": pa.array(data, pa.binary()), "doc_tokens": pa.array(total, pa.int64()),
                         "sequence_id": pa.array(sequence, pa.int64()), "offset": pa.array(offset, pa.int64())})

    # The row's number deals copies of a document, and rows without an id, to different groups, alike on every attempt.
    group = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    dealt = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), group.alias("group"))
    return dealt.groupBy("group").applyInArrow(
        packed, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long, "
                "sequence_id long, offset long")

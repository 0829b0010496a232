"""Byte-level BPE: texts to token ids and back, with a local rank file."""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A match of the split pattern holds white space only at its start and never passes from a letter to punctuation or a
# digit, so a text may be cut at these places without changing a token.
SAFE_BOUNDARY = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})|(?<=\p{L})(?=[\p{P}0-9])")

# The split pattern steps back through a run of white space character by character, which overflows the stack on very
# long ones.  They are encoded apart, as the one match they are.
LONG_SPACE = regex.compile(r"\p{White_Space}{4096,}")

# Texts are encoded in pieces of about this many characters, which bounds the memory of one call.
PIECE_CHARS = 1 << 18


def rank_file(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> bytes:
    """Content of a rank file in ``folder`` (by default the folder that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, without special tokens."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("local", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def pieces(text: str, size: int = PIECE_CHARS) -> list[str]:
    """``text`` cut at the first safe boundary after every ``size`` characters; one piece where there is none."""
    cuts = [0]
    while len(text) - cuts[-1] > size and (found := SAFE_BOUNDARY.search(text, cuts[-1] + size)):
        cuts.append(found.start())
    return [text[start:end] for start, end in zip(cuts, [*cuts[1:], len(text)])]


def token_ids(text: str, ranks: bytes) -> np.ndarray:
    """Token ids of a whole text, however long it or its runs of white space are."""
    found, start = [np.zeros(0, np.uint32)], 0

    def add(tokenizer: tiktoken.Encoding, parts: list[str]) -> None:
        found.extend(tokenizer.encode_to_numpy(part, disallowed_special=()) for part in parts)

    for run in LONG_SPACE.finditer(text):
        add(encoding(ranks), pieces(text[start:run.start()]))
        # The last character of a run belongs to what follows it, if anything does.
        start = run.end() - (run.end() < len(text))
        add(encoding(ranks, r"\s+"), [text[run.start():start]])
    add(encoding(ranks), pieces(text[start:]))
    return np.concatenate(found)


def encode(text: Column | str, ranks: bytes) -> Column:
    """Token ids (array of int) of a text column; a null or empty text has no ids."""
    @F.arrow_udf("array<int>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        ids = [token_ids(value.as_py() or "", ranks) for value in texts]
        ends = np.cumsum([0, *map(len, ids)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)))

    # Uses of the ids share one evaluation, as Spark does not repeat a column that it holds for non-deterministic.
    return encode_texts.asNondeterministic()(text)


def _per_list(lists: pa.Array, use) -> list:
    """``use`` applied to the ids of each list as a numpy array; a null list counts as empty."""
    offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
    return [use(values[start:end]) for start, end in zip(offsets[:-1], offsets[1:])]


def decode(ids: Column | str, ranks: bytes) -> Column:
    """The bytes (binary) that token ids stand for; they need not form valid UTF-8."""
    @F.arrow_udf("binary")
    def decode_ids(lists: pa.Array) -> pa.Array:
        tokenizer = encoding(ranks)
        return pa.array(_per_list(lists, lambda row: tokenizer.decode_bytes(row.tolist())), pa.binary())

    return decode_ids(ids)


def ids_sha256(ids: Column | str) -> Column:
    """SHA-256 (lowercase hex) of token ids as little-endian unsigned 32-bit integers."""
    @F.arrow_udf("string")
    def digest(lists: pa.Array) -> pa.Array:
        return pa.array(_per_list(lists, lambda row: hashlib.sha256(row.astype("<u4").tobytes()).hexdigest()), pa.string())

    return digest(ids)

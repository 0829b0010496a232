import hashlib
import random
import struct

from hypothesis import given, settings
from hypothesis import strategies as st

from rentwise.llm.byte_bpe import decode, encode, encoding, ids_sha256, pieces, rank_file, token_ids

ODD = [None, "", " ", "don't  stop\n\n now 12,345.67", "naïve 北京2024。 🙂" * 50, "   x", "a" * 5000, " " * 3000 + "x"]


@settings(max_examples=300, derandomize=True, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab1 '\n\t.,é北 s—"), max_size=60), st.integers(1, 9))
def test_cutting_never_changes_a_token(text, size):
    tokenizer = encoding(rank_file())
    parts = pieces(text, size)
    assert "".join(parts) == text
    assert [i for part in parts for i in tokenizer.encode_ordinary(part)] == tokenizer.encode_ordinary(text)


def test_round_trip_and_digests(spark):
    ranks = rank_file()
    rng = random.Random(4)
    long = " ".join(rng.choice(["word", "l'été", "12", "—", "x\n"]) for _ in range(150_000))
    rows = list(enumerate([*ODD, long, long]))
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = frame.withColumn("ids", encode("text", ranks)).select("doc_id", "ids", decode("ids", ranks).alias("bytes"),
                                                                  ids_sha256("ids").alias("digest")).collect()
    texts = dict(rows)
    assert len(found) == len(rows)
    for row in found:
        assert bytes(row.bytes).decode() == (texts[row.doc_id] or "")
        assert row.ids == encoding(ranks).encode_ordinary(texts[row.doc_id] or "")
        assert row.digest == hashlib.sha256(struct.pack(f"<{len(row.ids)}I", *row.ids)).hexdigest()


def test_single_bytes_decode(spark):
    """Ids of a cut character decode to its raw bytes."""
    ranks = rank_file()
    ids = encoding(ranks).encode_ordinary("🙂")[:1]
    row = spark.createDataFrame([(ids,), (None,)], "ids array<int>").select(decode("ids", ranks).alias("b")).collect()
    assert bytes(row[0].b) == encoding(ranks).decode_bytes(ids) and bytes(row[1].b) == b""


def test_long_runs_of_white_space():
    """Short enough ones equal the tokenizer's own ids; one of 5 million characters decodes to its text."""
    ranks = rank_file()
    for text in (" " * 5000 + "x", "a" + " \n" * 5000 + "x\n" + "\n" * 6000 + "1", "ab" + " " * 4096, "\u2003" * 5000 + "é " + "\t" * 4095 + ".", " " * 4097):
        assert token_ids(text, ranks).tolist() == encoding(ranks).encode_ordinary(text)
    text = "a" + " " * 5_000_000 + "x"
    ids = token_ids(text, ranks).tolist()
    assert encoding(ranks).decode(ids) == text and ids[-2:] == encoding(ranks).encode_ordinary("  x")[-2:]

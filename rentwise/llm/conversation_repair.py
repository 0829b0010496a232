"""Conversation structure repair: the cheapest edits that make a conversation alternate between user and assistant.

Repaired conversations are empty, or an optional system turn followed by pairs of a user's and an assistant's turn.  Only
four states matter on the way there: nothing kept yet, and after a system, user or assistant turn.  Hirschberg's method
finds the edits in linear space: the costs of reaching each state from the front, and of finishing from it, meet in the
middle; the best crossing is fixed, and both halves are solved in the same way.

Rows are first reduced to a code of a byte, in blocks of bounded size in the order of their turns.  A block's costs between
all states are four short vectors, so the crossings between the blocks of a long conversation are found by the same method,
and each block is then solved by itself, wherever it lies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from rentwise.llm.common import written

BLOCK_TURNS = 4_096
SPACE = " \t\n\x0b\x0c\r"

EMPTY, SYSTEM, USER, ASSISTANT = range(4)  # what the last turn kept so far is
OTHER = 0  # a role whose initial is none of s, u, a
SOUND, CUT_OFF, UNWANTED = 0, 4, 8  # added to a turn's role; unwanted turns are blank or repeated
END = 12  # stands behind a conversation's last turn

KEEP, REROLE, DELETE, INSERT = "KRDI"
CHANGED, DELETED, INSERTED, LEFT_CUT_OFF = 3, 4, 3, 3  # costs
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # the turn that may be added in each state
ROLE = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

# From each state, the states that can follow, each with its least cost and the edits for it (the ASCII-least of them).
Step = list[dict[int, tuple[int, str]]]


def _step(code: int) -> Step:
    """What one turn (or the end) allows from each state, with up to two turns inserted before it."""
    kind, role = code & ~3, code & 3
    step: Step = []
    for state in range(4):
        options: dict[int, list[tuple[int, str]]] = {}
        cost, letters = 0, ""
        for _ in range(3):
            if code == END:
                if state in (EMPTY, ASSISTANT):
                    options.setdefault(EMPTY, []).append((cost, letters))
            else:
                options.setdefault(state, []).append((cost + DELETED, letters + DELETE))
                if kind != UNWANTED:
                    left = cost + (LEFT_CUT_OFF if kind == CUT_OFF else 0)
                    options.setdefault(NEXT[state], []).append((left + CHANGED, letters + REROLE))
                    if role and (role == NEXT[state] or (role, state) == (SYSTEM, EMPTY)):
                        options.setdefault(role, []).append((left, letters + KEEP))
            state, cost, letters = NEXT[state], cost + INSERTED, letters + INSERT
        step.append({after: min(ways) for after, ways in options.items()})
    return step


STEPS = [_step(code) for code in range(END + 1)]


def forward(steps: Sequence[Step], start: int) -> dict[int, tuple[int, int]]:
    """Per state that can be reached from ``start``: the least cost, and the rank of its edits in ASCII order.

    The edits that lead to two states always differ before the shorter ones end, as each turn has one edit other than
    insertions; so ranks settle every later comparison and the edits themselves need not be kept.
    """
    reached = {start: (0, 0)}
    for step in steps:
        ways: dict[int, tuple] = {}
        for state, (cost, rank) in reached.items():
            for after, (more, edits) in step[state].items():
                ways[after] = min(ways.get(after, (float("inf"),)), (cost + more, rank, edits))
        order = {way[1:]: rank for rank, way in enumerate(sorted(ways.values(), key=lambda way: way[1:]))}
        reached = {after: (way[0], order[way[1:]]) for after, way in ways.items()}
    return reached


def backward(steps: Sequence[Step], end: int) -> dict[int, int]:
    """Per state from which ``end`` can be reached: the least cost."""
    left = {end: 0}
    for step in reversed(steps):
        left = {state: min(costs) for state in range(4)
                if (costs := [cost + left[after] for after, (cost, _) in step[state].items() if after in left])}
    return left


def crossings(steps: Sequence[Step], start: int, end: int) -> list[int]:
    """The states between the steps on the cheapest way from ``start`` to ``end`` whose edits are ASCII-least."""
    if len(steps) < 2:
        return []
    middle = len(steps) // 2
    here, left = forward(steps[:middle], start), backward(steps[middle:], end)
    least = min(here[state][0] + left[state] for state in here.keys() & left.keys())
    best = min((here[state][1], state) for state in here.keys() & left.keys() if here[state][0] + left[state] == least)[1]
    return [*crossings(steps[:middle], start, best), best, *crossings(steps[middle:], best, end)]


@lru_cache(maxsize=100_000)
def repair(codes: bytes, start: int = EMPTY, end: int = EMPTY) -> tuple[int, str]:
    """Cost and edits that lead from ``start`` to ``end`` over these turns."""
    steps = [STEPS[code] for code in codes]
    states = [start, *crossings(steps, start, end), end]
    taken = [step[state][after] for step, state, after in zip(steps, states, states[1:])]
    return sum(cost for cost, _ in taken), "".join(edits for _, edits in taken)


def _illegal(codes: Sequence[int]) -> int:
    return sum((a & 3, b & 3) not in LEGAL for a, b in pairwise(codes))


@lru_cache(maxsize=100_000)
def _summary(codes: bytes) -> dict:
    """What the rest of its conversation has to know about a block: costs and ranks between all states (four states after
    each state before; -1 for no way), its illegal neighbours, and the codes at its ends."""
    steps = [STEPS[code] for code in codes]
    ways = [forward(steps, start) for start in range(4)]
    return {"ways": [number for way in ways for state in range(4) for number in way.get(state, (-1, -1))],
            "illegal": _illegal(codes), "first": codes[0], "last": codes[-1]}


SUMMARY = pa.struct([("ways", pa.list_(pa.int32())), ("illegal", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])
SUMMARY_TYPE = "struct<ways:array<int>,illegal:long,first:int,last:int>"


def _unpacked(ways: Sequence[int]) -> Step:
    numbers = np.asarray(ways).reshape(4, 4, 2).tolist()
    return [{after: tuple(way) for after, way in enumerate(row) if way[0] >= 0} for row in numbers]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows of one conversation, at most BLOCK_TURNS long, from rows in order."""
    number = 0
    for batch in batches:
        ids, codes, keys = batch.column("conv_id"), batch.column("code").to_numpy().astype(np.uint8), batch.column("key")
        encoded = ids.dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(np.diff(encoded, prepend=-2)).tolist() + [len(encoded)]
        cuts = [cut for a, b in zip(edges, edges[1:]) for cut in range(a, b, BLOCK_TURNS)] + [len(encoded)]
        texts = [codes[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
        partition = batch.column("part")[0].as_py() if len(ids) else 0
        yield pa.RecordBatch.from_pydict({
            "conv_id": ids.take(pa.array(cuts[:-1], pa.int64())),
            "block": pa.array([partition << 40 | number + i for i in range(len(texts))], pa.int64()), "codes": pa.array(texts, pa.binary()),
            "keys": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), keys),
            "summary": pa.array([_summary(text) for text in texts], SUMMARY)})
        number += len(texts)


def _routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every block of a conversation the states before and after it, whether it is the last, and its illegal
    neighbours, the one at its start included."""
    for batch in batches:
        rows = []
        for blocks in batch.column("blocks").to_pylist():
            summaries = [block["summary"] for block in blocks]
            steps = [*(_unpacked(summary["ways"]) for summary in summaries), STEPS[END]] if len(blocks) > 1 else []
            starts = [EMPTY, *crossings(steps, EMPTY, EMPTY)][:len(blocks)]
            borders = [0, *(_illegal((a["last"], b["first"])) for a, b in pairwise(summaries))]
            rows += zip([block["block"] for block in blocks], starts, [*starts[1:], EMPTY], [False] * (len(blocks) - 1) + [True],
                        [summary["illegal"] + border for summary, border in zip(summaries, borders)])
        columns = zip(*rows) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
            pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.int64()))], ["block", "start", "end", "last", "illegal"])


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's cost and edits, and the turns it leaves: a new role (null if kept) and a key (null if inserted)."""
    for batch in batches:
        rows = []
        for block in batch.select(["codes", "keys", "start", "end", "last"]).to_pylist():
            cost, audit = repair(block["codes"] + bytes([END] * block["last"]), block["start"], block["end"])
            state, keys, codes, turns = block["start"], iter(block["keys"]), iter(block["codes"]), []
            for edit in audit:
                key, code = (None, None) if edit == INSERT else (next(keys), next(codes))
                if edit != DELETE:
                    state = code & 3 if edit == KEEP else NEXT[state]
                    turns.append({"role": None if edit == KEEP else ROLE[state], "key": key})
            rows.append((cost, audit, turns))
        cost, audit, turns = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([
            *(batch.column(name) for name in ("conv_id", "block", "illegal")), pa.array(cost, pa.int64()), pa.array(audit, pa.string()),
            pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("key", pa.binary())])))],
            ["conv_id", "block", "illegal", "cost", "audit", "turns"])


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Find faults in conversations and repair them with the cheapest edits.

    Turns are taken in the order of ``turn`` (nulls first), ties by role and then text.  A row's first fault counts: blank
    (no text but white space), duplicate (role and text stood earlier in the conversation) or truncated (no full stop,
    exclamation or question mark at the end).  A null role or text counts as empty.  Rows without a conversation's id form one conversation.

    Returns two tables.  The first has one row per conversation: ``gaps`` (turn numbers missing between the first and the
    last), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbouring roles that may not follow each other),
    ``cost`` and ``audit`` (the edits' initials: keep, rerole, delete, insert).  The second has the repaired turns:
    ``conv_id``, ``block`` and ``place`` (which order them), ``role`` and ``text``.
    """
    end = F.rtrim("text", F.lit(SPACE))
    texts = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                         F.coalesce(text, F.lit("")).alias("text"))
    # From here on rows are narrow: a text is known by its key within the conversation, and ties are ordered by its beginning.
    parts = [part for name in ("conv_id", "role") for part in (F.coalesce(F.col(name).cast("string"), F.lit("")), F.lit("\0"))]
    texts = texts.withColumn("key", F.unhex(F.md5(F.concat(*parts, "text"))))
    initial = F.array_position(F.array(*map(F.lit, "sua")), F.left("role", F.lit(1))).cast("int")
    order = ["conv_id", "turn", "role", "head", "key", "code"]
    again = F.row_number().over(Window.partitionBy("key").orderBy("turn")) > 1
    fault = F.when(F.col("blank"), "blank").when(again, "duplicate").when(F.col("cut"), "truncated")
    weight = F.when(F.col("fault") == "truncated", CUT_OFF).when(F.col("fault").isNotNull(), UNWANTED).otherwise(SOUND)
    rows = written(texts.select("conv_id", "turn", "role", F.left("text", F.lit(64)).alias("head"), "key", initial.alias("initial"),
                                (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(*".!?")).alias("cut"))
                        .withColumn("fault", fault).withColumn("code", F.col("initial") + weight).select(*order, "fault"), "conversation-turns")

    # Ranges of turns, not whole conversations, go to a task.
    ordered = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .select("conv_id", "code", "key", F.spark_partition_id().cast("long").alias("part")))
    kind = rows.schema["conv_id"].dataType.simpleString()
    blocks = written(ordered.mapInArrow(_blocks, f"conv_id {kind}, block long, codes binary, keys array<binary>, summary {SUMMARY_TYPE}"),
                     "conversation-blocks")
    routes = (blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "summary"))).alias("blocks"))
                    .select("blocks").mapInArrow(_routes, "block long, start int, end int, last boolean, illegal long"))
    solved = written(blocks.drop("summary").join(routes, "block").mapInArrow(
        _edits, f"conv_id {kind}, block long, illegal long, cost long, audit string, turns array<struct<role:string,key:binary>>"), "conversation-edits")

    faults = ["blank", "duplicate", "truncated"]
    counts = rows.groupBy("conv_id", "turn").agg(*(F.count_if(F.col("fault") == name).alias(name) for name in faults))
    edits = solved.select("conv_id", "illegal", "cost", F.struct("block", "audit").alias("part"))
    missing = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    audits = (counts.unionByName(edits, allowMissingColumns=True).groupBy("conv_id")
                    .agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"), *(F.sum(name).alias(name) for name in [*faults, "illegal", "cost"]),
                         F.array_join(F.transform(F.sort_array(F.collect_list("part")), lambda part: part.audit), "").alias("audit")))
    left = solved.select("conv_id", "block", F.posexplode("turns").alias("place", "turn")).select("conv_id", "block", "place", "turn.*")
    found = texts.select("key", F.col("role").alias("old_role"), "text").dropDuplicates(["key"])
    # Inserted turns have no text to look up; they would all meet in one task.
    kept = left.where("key IS NOT NULL").join(found, "key").withColumn("role", F.coalesce("role", "old_role"))
    inserted = left.where("key IS NULL").withColumn("text", F.lit(""))
    columns = ["conv_id", "block", "place", "role", "text"]
    repaired = kept.select(*columns).unionByName(inserted.select(*columns))
    return audits, repaired


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 (lowercase hex) of each conversation's lines ``role:text``, read in order without holding a conversation."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conversation, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or conversation != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conversation, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield from_rows(done)
        yield from_rows([(current, digest.hexdigest())] if digest else [])

    def from_rows(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"conv_id": [row[0] for row in rows], "repaired_sha256": [row[1] for row in rows]}, schema=schema)

    kind = repaired.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(kind)), ("repaired_sha256", pa.string())])
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "block", "place")
    return ordered.select("conv_id", F.concat("role", F.lit(":"), "text")).mapInArrow(digests, f"conv_id {kind.simpleString()}, repaired_sha256 string")

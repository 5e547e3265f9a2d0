"""The prefix trie of conversations: how many begin with the same turns, and what sharing them saves.

Conversations that begin alike share a path from the root.  The turns of a
conversation become the positional columns of a row, and one SQL ``ROLLUP``
over these columns aggregates all prefixes together.  A conversation of more
than ``BLOCK`` turns continues in further rows, each keyed by the node where
the row before it ended, so any length fits the same columns.

That node is known without walking the trie: it is a hash of all turns so far
that can be put together from parts.  Turns are sorted over all tasks, and a
conversation that spans several tasks is carried on by a few numbers per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.session import checkpoint_root

BLOCK = 8
TURNS = [f"t{i}" for i in range(1, BLOCK + 1)]
START = ["block", "start1", "start2"]   # the node that a row of turns continues
PRIME = (1 << 61) - 1
BASES = (0x12D2A93C5B6E5A17, 0x0B9F4C8D7E3A6151)
DIGEST_ROWS = 1 << 16                   # conversation ids joined to one text on the way to a digest
BATCH_ROWS = 8192


def ordered_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """One short row per turn: ``conv_id``, ``position`` from 1, and ``turn``, an id of its role and text.

    Turns are ordered by ``turn_col`` (null first), ties by role, then text.
    A null role or text counts as empty.  The id is a digest with the length of
    the text in code points.  Rows without a conversation take no part.
    """
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("place"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    digest = F.md5(F.concat_ws(":", F.length("role"), "role", "text").cast("binary"))
    return _numbered(rows, ["conv_id", "place", "role", "text"], F.concat_ws(":", digest, F.length("text"))).select(
        "conv_id", "position", "turn")


def _longer(state: tuple, conv: int, turn: str) -> tuple:
    """Conversation, length and prefix hashes after one more turn."""
    _, length, *hashes = state if state and state[0] == conv else (conv, 0, 0, 0)
    parts = int(turn[:15], 16), int(turn[15:30], 16)
    return conv, length + 1, *((h * base + part) % PRIME for h, base, part in zip(hashes, BASES, parts))


def _continued(before: tuple | None, state: tuple) -> tuple:
    """``state``, counted from the start of a task, as part of the conversation that ``before`` ended in."""
    if not before or before[0] != state[0]:
        return state
    moved = (b * pow(base, state[1], PRIME) + h for b, base, h in zip(before[2:], BASES, state[2:]))
    return state[0], before[1] + state[1], *(h % PRIME for h in moved)


def _numbered(rows: DataFrame, order: list[str], turn: Column) -> DataFrame:
    """Per turn: ``position``, whether it is the ``last``, and the prefix hashes before and after it.

    The sorted rows are checkpointed, so that every task meets the same rows
    when the last state of one is handed to the next.  The driver holds one
    state per task.
    """
    checkpoint_root(rows.sparkSession)
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", turn.alias("turn")).checkpoint()

    def last_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = state = None
        for batch in batches:
            for conv, turn in zip(*(c.to_pylist() for c in batch.columns)):
                first = conv if first is None else first
                state = _longer(state, conv, turn)
        found = [(TaskContext.get().partitionId(), first, *state)] if state else []
        yield _batch(found, ["part", "first", "conv_id", "length", "h1", "h2"])

    before, following, state = {}, {}, None
    ends = sorted(tuple(r) for r in ranged.mapInArrow(
        last_state, "part long, first long, conv_id long, length long, h1 long, h2 long").collect())
    for (part, first, *own), after in zip(ends, [*ends[1:], (None, None)]):
        before[part], following[part] = state, after[1]
        state = _continued(state if first == own[0] else None, tuple(own))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        state, rows = before.get(part), []
        for batch in batches:
            for conv, turn in zip(*(c.to_pylist() for c in batch.columns)):
                old, state = state, _longer(state, conv, turn)
                if rows:
                    rows[-1][3] = rows[-1][0] != conv
                    if len(rows) == BATCH_ROWS:
                        yield _batch(rows, names)
                        rows = []
                hashes = old[2:] if old and old[0] == conv else (0, 0)
                rows.append([conv, state[1], turn, following[part] != conv, *hashes, *state[2:]])
        yield _batch(rows, names)

    names = ["conv_id", "position", "turn", "last", "start1", "start2", "end1", "end2"]
    return ranged.mapInArrow(number, "conv_id long, position long, turn string, last boolean, start1 long, start2 long, "
                                     "end1 long, end2 long")


def _batch(rows: list, names: list[str]) -> pa.RecordBatch:
    kinds = {"turn": pa.string(), "last": pa.bool_(), "key": pa.string(), "ids": pa.string(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds.get(name, pa.int64()))
                                       for i, name in enumerate(names)], names)


def _blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Turns of each conversation as rows of ``BLOCK`` columns; one without turns has an empty row."""
    slot = (F.col("position") - 1) % BLOCK
    rows = _numbered(turns.select("conv_id", "position", "turn"), ["conv_id", "position", "turn"], F.col("turn"))
    rows = rows.groupBy("conv_id", F.expr(f"(position - 1) div {BLOCK}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("position", "turn")))["turn"].alias("turns"), F.max("last").alias("last"),
        *[F.max(F.when(slot == 0, F.col(c))).alias(c) for c in ("start1", "start2")],
        *[F.coalesce(F.max(F.when(slot == BLOCK - 1, F.col(c))), F.lit(0)).alias(c) for c in ("end1", "end2")])
    silent = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct().join(
        rows.select("conv_id"), "conv_id", "left_anti")
    nothing = F.lit(0).cast("long")
    rows = rows.unionByName(silent.select("conv_id", nothing.alias("block"), F.array().cast("array<string>").alias("turns"),
                                          F.lit(True).alias("last"), *[nothing.alias(c) for c in ("start1", "start2", "end1", "end2")]))
    return rows.select("conv_id", *START, "last", "end1", "end2", *[F.get("turns", F.lit(i)).alias(t) for i, t in enumerate(TURNS)])


def _rollup(rows: DataFrame, sums: str) -> DataFrame:
    """``sums`` for each prefix of the turn columns, with its ``level`` (turns in the prefix) and ``path``."""
    found = rows.sparkSession.sql(
        f"SELECT {', '.join(START + TURNS)}, {BLOCK} - bit_count(grouping_id()) AS level, {sums} "
        f"FROM {{rows}} GROUP BY {', '.join(START)}, ROLLUP({', '.join(TURNS)})", rows=rows)
    found = found.withColumn("path", F.array_compact(F.array(*TURNS)))
    # a row with fewer turns than the level ended above it; the node at level 0 was counted in the block before
    return found.where("size(path) = level AND (level > 0 OR block = 0)")


def _node(path: Column | None = None, start: list = START) -> Column:
    """The key of the node that ``path`` leads to from the start of a block."""
    return F.md5(F.concat_ws(",", *[F.col(c) if isinstance(c, str) else c for c in start],
                             *([] if path is None else [path])).cast("binary"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the root (no turns) included.

    ``turns`` has the columns of :func:`ordered_turns`; positions may have
    gaps.  ``conversations`` may name further ``conv_id`` that have no turns;
    they are members of the root alone.  Without any conversation there are no rows.

    ``conv_id`` is the smallest member and, with ``depth``, names the node;
    ``parent_conv_id`` does so for its parent (null for the root).  ``n_convs``
    counts the members, ``n_children`` the nodes one turn longer, ``n_leaves``
    the childless nodes of the subtree, the node itself included.
    ``saved_tokens`` sums over the subtree the length of each node's last text
    for every member but one.  ``ends_sha256`` is the SHA-256 of the ids of the
    members that end here, ascending and comma-joined.
    """
    conversations = turns.select("conv_id") if conversations is None else conversations
    blocks = stored(_blocks(turns, conversations), "turns")
    path = F.array_compact(F.array(*TURNS))
    nodes = _rollup(
        blocks.withColumn("reach", F.size(path) + F.when(F.col("last"), 0).otherwise(1)),
        "min(conv_id) AS conv_id, count(*) AS n_convs, max(reach) AS reach, max(end1) AS end1, max(end2) AS end2")
    full = F.col("level") == BLOCK
    length = F.coalesce(F.substring_index(F.element_at("path", -1), ":", -1).cast("long"), F.lit(0))
    above = F.slice("path", 1, F.greatest(F.col("level") - 1, F.lit(0)))
    nodes = stored(nodes.select(
        *START, *TURNS, "conv_id", "n_convs", (F.col("block") * BLOCK + F.col("level")).alias("depth"), "level",
        F.when(full, _node(None, [F.col("block") + 1, "end1", "end2"])).otherwise(_node(F.col("path"))).alias("key"),
        F.when((F.col("block") > 0) | (F.col("level") > 0), _node(above)).alias("parent"),
        (F.col("reach") == F.col("level")).cast("long").alias("leaves"),
        F.when(F.col("level") > 0, (F.col("n_convs") - 1) * length).otherwise(0).alias("saved")), "nodes")
    below = _rollup(_with_later_blocks(nodes), "sum(leaves) AS n_leaves, sum(saved) AS saved_tokens, max(end_key) AS end_key")
    below = below.select(F.when(full, F.col("end_key")).otherwise(_node(F.col("path"))).alias("key"), "n_leaves", "saved_tokens")
    children = nodes.groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ended = blocks.where("last").select(
        F.when(F.size(path) == BLOCK, _node(None, [F.col("block") + 1, "end1", "end2"])).otherwise(_node(path)).alias("key"), "conv_id")
    found = nodes.join(below, "key").join(children, "key", "left").join(_digests(ended), "key", "left").join(
        parents, "parent", "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def _with_later_blocks(nodes: DataFrame) -> DataFrame:
    """Add to each node that ends a block what lies in all blocks below it.

    Sums run up the tree of blocks by doubling: after ``r`` steps a block holds
    the sums of all blocks fewer than ``2^r`` steps below it.
    """
    ends = nodes.withColumn("end_key", F.when(F.col("level") == BLOCK, F.col("key")))
    if nodes.where("block > 0").isEmpty():
        return ends
    above = nodes.where(F.col("level") == BLOCK).select("key", _node().alias("up"))
    sums = nodes.where("block > 0").groupBy(_node().alias("key")).agg(F.sum("leaves").alias("later_leaves"), F.sum("saved").alias("later_saved"))
    sums = stored(sums.join(above, "key").select("key", F.when(F.col("up").isin(_root()), None).otherwise(F.col("up")).alias("up"),
                                                 "later_leaves", "later_saved"), "blocks")
    while not sums.where("up IS NOT NULL").isEmpty():
        gained = sums.where("up IS NOT NULL").groupBy(F.col("up").alias("key")).agg(
            F.sum("later_leaves").alias("more_leaves"), F.sum("later_saved").alias("more_saved"))
        higher = sums.select(F.col("key").alias("up"), F.col("up").alias("higher"))
        sums = stored(sums.join(gained, "key", "left").join(higher, "up", "left").select(
            "key", F.col("higher").alias("up"), (F.col("later_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("later_leaves"),
            (F.col("later_saved") + F.coalesce("more_saved", F.lit(0))).alias("later_saved")), "blocks")
    return ends.join(sums.drop("up"), "key", "left").withColumns({
        "leaves": F.col("leaves") + F.coalesce("later_leaves", F.lit(0)),
        "saved": F.col("saved") + F.coalesce("later_saved", F.lit(0))})


def _root() -> str:
    return hashlib.md5(b"0,0,0").hexdigest()


def _digests(ended: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ``conv_id`` of each ``key``.

    All tasks join ids to longer texts; only these texts then meet in order.
    """
    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids = None, []
        for batch in batches:
            done = []
            for new, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if ids and (new != key or len(ids) == DIGEST_ROWS):
                    done.append((key, ids[0], ",".join(map(str, ids))))
                    ids = []
                key = new
                ids.append(conv)
            yield _batch(done, ["key", "first", "ids"])
        yield _batch([(key, ids[0], ",".join(map(str, ids)))] if ids else [], ["key", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = state = None
        for batch in batches:
            done = []
            for new, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if new != key:
                    if state:
                        done.append((key, state.hexdigest()))
                    key, state = new, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield _batch(done, ["key", "ends_sha256"])
        yield _batch([(key, state.hexdigest())] if state else [], ["key", "ends_sha256"])

    order = ["key", "conv_id"]
    texts = ended.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join_ids, "key string, first long, ids string")
    return texts.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digest, "key string, ends_sha256 string")


def conversation_trie(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                      text_col: str = "text") -> DataFrame:
    """The prefix trie of a table with one row per turn; see :func:`ordered_turns` and :func:`prefix_trie`."""
    return prefix_trie(ordered_turns(turns, conv_col, turn_col, role_col, text_col))

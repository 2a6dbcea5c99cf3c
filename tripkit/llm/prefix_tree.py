"""Trie of conversations: which openings they share and what computing them once saves.

Conversations are sorted by their turns over the whole cluster, so those with a
common opening are neighbours. Within a part of that order, neighbours are joined by
descending length of their common opening; every join of two groups is a branching
node of the tree. Nodes that reach over the edge of a part are contracted to their
sums and added up over the parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.llm.graphs import stored

NO_ENDS = hashlib.sha256(b"").hexdigest()

_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_NODES = ("part int, key binary, parent_key binary, end_id long, conv_id long, depth long, parent_conv_id long, "
          "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def _ordered(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation, its turns as digests and lengths, with the part of the order it lies in."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct("turn", role.alias("role"), digest.alias("digest"), F.char_length(text).cast("long").alias("chars"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return (rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turns.digest").alias("turns"),
                    F.col("turns.chars").alias("chars"))
            .repartitionByRange("turns", "conv_id").withColumn("part", F.spark_partition_id()))


def _shared_with_last(ordered: DataFrame) -> dict[int, int]:
    """Turns that each part's first conversation shares with the one before it; -1 for the first part.

    One row per part, which holds thousands of conversations.
    """
    edges = (ordered.groupBy("part").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
             .withColumn("before", F.lag("last").over(Window.orderBy("part"))))
    differs = F.array_position(F.zip_with("first", "before", lambda a, b: a.eqNullSafe(b)), F.lit(False))
    shared = F.when(F.col("before").isNull(), -1).when(differs > 0, differs - 1).otherwise(F.size("first"))
    return {row.part: row.shared for row in edges.select("part", shared.alias("shared")).collect()}


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Whole parts from batches sorted by part."""
    current, held = None, []
    for batch in batches:
        part = batch.column("part").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if held and part[start] != current:
                yield current, pa.Table.from_batches(held)
                held = []
            current = int(part[start])
            held.append(batch.slice(start, end - start))
    if held:
        yield current, pa.Table.from_batches(held)


def _path_keys(digests: np.ndarray, depth: int) -> list[bytes]:
    """Key of every opening of one conversation, from no turn to ``depth`` turns."""
    keys = [b""]
    for turn in digests[:depth]:
        keys.append(hashlib.md5(keys[-1] + turn.tobytes()).digest())
    return keys


class _Part:
    """Conversations of one part in order, and the tree over them."""

    def __init__(self, rows: pa.Table, before: int, after: int):
        turns = rows.column("turns").combine_chunks()
        self.ids = rows.column("conv_id").to_numpy()
        self.size = pc.list_value_length(turns).to_numpy().astype(np.int64)
        self.start = np.cumsum(self.size) - self.size
        flat = turns.flatten().cast(pa.binary(16))
        self.digests = (np.frombuffer(flat.buffers()[1], dtype=np.uint64).reshape(-1, 2)[flat.offset:flat.offset + len(flat)]
                        if len(flat) else np.zeros((0, 2), dtype=np.uint64))
        self.before, self.after = before, after
        self.shared = self._shared()
        # Characters before each turn, over all turns of the part.
        self.chars = np.concatenate(([0], np.cumsum(rows.column("chars").combine_chunks().flatten().to_numpy())))

    def _shared(self) -> np.ndarray:
        """Turns shared with the conversation before, for each one and the end of the part."""
        common = np.minimum(self.size[:-1], self.size[1:])
        turn = np.arange(common.sum()) - np.repeat(np.cumsum(common) - common, common)
        a, b = np.repeat(self.start[:-1], common) + turn, np.repeat(self.start[1:], common) + turn
        at = np.where((self.digests[a] != self.digests[b]).any(axis=1), turn, np.iinfo(np.int64).max)
        filled = np.flatnonzero(common)
        shared = common.copy()
        if len(filled):
            shared[filled] = np.minimum(common[filled], np.minimum.reduceat(at, (np.cumsum(common) - common)[filled]))
        return np.concatenate(([self.before], shared, [self.after]))

    def opening_chars(self, conv: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Characters in the first turns of conversations."""
        return self.chars[self.start[conv] + np.maximum(turns, 0)] - self.chars[self.start[conv]]

    def merge(self) -> dict[str, np.ndarray]:
        """Join neighbours by descending shared depth; one entry per node with members or children of its own.

        Each group is an interval of the order, so its two ends find each other.
        """
        n = len(self.ids)
        left, right, depth = list(range(n)), list(range(n)), self.size.tolist()
        least, children = self.ids.tolist(), [0] * n
        top, parent = [0] * n, [-1] * n
        merged_away = set()
        by_end, by_start = list(range(n)), list(range(n))
        shared = self.shared[1:n]
        for edge in (np.argsort(-shared, kind="stable") + 1).tolist():
            at = int(self.shared[edge])
            low, high = by_end[edge - 1], by_start[edge]
            if depth[low] > at:
                node = len(depth)
                left.append(left[low]), right.append(right[low]), depth.append(at)
                least.append(least[low]), children.append(1), top.append(0), parent.append(-1)
                top[low], parent[low] = at + 1, node
            else:
                node = low
            if depth[high] > at:
                top[high], parent[high] = at + 1, node
                children[node] += 1
            else:
                merged_away.add(high)
            right[node], least[node] = right[high], min(least[node], least[high])
            by_start[left[node]] = by_end[right[node]] = node
        kept = np.array([i for i in range(len(depth)) if i not in merged_away])
        nodes = {"left": left, "right": right, "depth": depth, "least": least, "children": children, "top": top}
        found = {name: np.array(values, dtype=np.int64)[kept] for name, values in nodes.items()}
        parents = np.array(parent)[kept]
        found["parent_left"] = np.where(parents < 0, 0, np.array(left)[parents])
        found["parent_right"] = np.where(parents < 0, n - 1, np.array(right)[parents])
        found["parent_least"] = np.array(least)[parents]
        return found

    def _open(self, left: np.ndarray, right: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether nodes go on in the part before, and in the part after."""
        return (left == 0) & (depth <= self.before), (right == len(self.ids) - 1) & (depth <= self.after)

    def nodes(self, part: int) -> Iterator[pa.RecordBatch]:
        """Every node of the part; those that other parts share have a key and only this part's sums."""
        found, n = self.merge(), len(self.ids)
        count = found["depth"] - found["top"] + 1
        row = np.repeat(np.arange(len(count)), count)
        depth = found["top"][row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        left, right = found["left"][row], found["right"][row]
        own, inner = depth == found["depth"][row], depth > found["top"][row]
        goes_back, goes_on = self._open(left, right, depth)

        leaves = np.concatenate(([0], np.cumsum(self.shared[1:] < self.size)))
        order = np.arange(n)
        repeated = np.concatenate(([0], np.cumsum(self.opening_chars(order, self.shared[:-1]))))
        # The first member repeats nothing, unless an earlier part has the node's first member.
        first = np.where(goes_back, left, left + 1)
        saved = repeated[right + 1] - repeated[first] - (right + 1 - first) * self.opening_chars(left, depth - 1)
        children = np.where(own, found["children"][row], 1) - (goes_back & (self.before > depth))

        keys = [_path_keys(self.digests[self.start[i]:self.start[i] + self.size[i]], shared)
                for i, shared in ((0, self.before), (n - 1, self.after))]

        def key(back: np.ndarray, on: np.ndarray, at: np.ndarray) -> list[bytes | None]:
            result = [None] * len(at)
            for i in np.flatnonzero(back | on).tolist():
                result[i] = keys[0 if back[i] else 1][at[i]]
            return result

        parent_left = np.where(inner, left, found["parent_left"][row])
        parent_right = np.where(inner, right, found["parent_right"][row])
        parent_back, parent_on = self._open(parent_left, parent_right, depth - 1)
        has_parent = depth > 0
        own_key = key(goes_back, goes_on, depth)

        # Conversations that end at a node are its first members, one run of equal ones.
        runs = np.flatnonzero(np.concatenate(([True], (self.shared[1:-1] < self.size[1:]) | (self.size[:-1] < self.size[1:]),
                                              [True])))
        run_end = runs[np.searchsorted(runs, left, "right")]
        ends = [NO_ENDS] * len(row)
        for i in np.flatnonzero(own & (self.size[left] == depth)).tolist():
            ids = self.ids[left[i]:run_end[i]]
            if own_key[i] is None:
                ends[i] = hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()
            else:
                yield _batch(len(ids), part=np.full(len(ids), part), key=[own_key[i]] * len(ids), end_id=ids)
        parent_least = np.where(inner, found["least"][row], found["parent_least"][row])
        yield _batch(
            len(row), part=np.full(len(row), part), key=own_key,
            parent_key=key(parent_back & has_parent, parent_on & has_parent, depth - 1), conv_id=found["least"][row],
            depth=depth, parent_conv_id=pa.array(parent_least, mask=~has_parent), n_convs=right - left + 1,
            n_children=children, n_leaves=leaves[right + 1] - leaves[left], saved_tokens=saved, ends_sha256=ends)


def _batch(size: int, **columns) -> pa.RecordBatch:
    types = {"part": pa.int32(), "key": pa.binary(), "parent_key": pa.binary(), "ends_sha256": pa.string()}
    names = [field.split()[0] for field in _NODES.split(", ")]
    arrays = []
    for name in names:
        kind, values = types.get(name, pa.int64()), columns.get(name)
        if values is None:
            values = pa.nulls(size, kind)
        arrays.append(values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind))
    return pa.RecordBatch.from_arrays(arrays, names)


def _build(shared: dict[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    parts = sorted(shared)
    after = {part: shared[later] for part, later in zip(parts, parts[1:])}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _parts(batches):
            yield from _Part(rows, shared[part], after.get(part, -1)).nodes(part)
    return run


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each key's ids, read in order and never held together."""
    current, state = None, None
    for batch in batches:
        for key, end_id in zip(batch.column("key").to_pylist(), batch.column("end_id").to_pylist()):
            if key == current:
                state.update(b",%d" % end_id)
                continue
            if state is not None:
                yield pa.record_batch({"key": [current], "ends": [state.hexdigest()]})
            current, state = key, hashlib.sha256(b"%d" % end_id)
    if state is not None:
        yield pa.record_batch({"key": [current], "ends": [state.hexdigest()]})


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    One row per node: the conversations that begin with these turns (``n_convs``, the
    smallest ``conv_id``, and ``ends_sha256`` over the ids of those that end here,
    ascending and joined by commas), ``depth`` in turns, the parent's smallest id,
    children, childless nodes below or at it, and ``saved_tokens``: the characters
    that need not be computed again in its subtree if every opening is computed once.

    Turns go by ``turn``, NULL first; equal ones by role, then by content. A NULL role or
    text counts as empty. A repeated row is a turn of its own. Rows without conv_id
    are left out. ``conversations`` may list ids that have no turns; they end at the
    root. Without conversations there is no node. Other columns are ignored.

    Texts are hashed where they are read. A conversation's digests are one row, and equal
    conversations may fill many parts. Ids that end at one node pass through one task, in
    order and one at a time, since a digest over them can't be split.
    """
    ordered = stored(_ordered(turns, conversations), "ordered")
    rows = stored(ordered.repartition("part").sortWithinPartitions("part", "turns", "conv_id")
                  .mapInArrow(_build(_shared_with_last(ordered)), _NODES), "nodes")
    inside, pieces = rows.where("key is null"), rows.where("key is not null and end_id is null")
    ends = (rows.where("end_id is not null").select("key", "end_id").repartition("key")
            .sortWithinPartitions("key", "end_id").mapInArrow(_hash_ends, "key binary, ends string"))
    whole = (pieces.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_key").alias("parent_key"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
        .join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends", F.lit(NO_ENDS))))
    least = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    # Joined by part as well, so that the many children of one node don't meet in a task.
    least_by_part = pieces.select("part", F.col("key").alias("parent_key")).join(least, "parent_key")
    below = inside.where("parent_key is not null").drop("parent_conv_id").join(least_by_part, ["part", "parent_key"])
    return (inside.where("parent_key is null").select(_COLUMNS)
            .unionByName(below.select(_COLUMNS))
            .unionByName(whole.join(least, "parent_key", "left").select(_COLUMNS)))

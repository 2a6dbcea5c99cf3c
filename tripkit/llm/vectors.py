"""Near-duplicate vectors by a pigeonhole join over subspaces.

Unit vectors are rotated and split into blocks of few dimensions. The squared
distance of a close pair is spread over the blocks, so in at least one of them it is
within that block's share. Pairs that are close in some block are checked on the
whole vectors.

Vectors are dealt out in packs, and every two packs meet in some task, which reads
both from the stored table. So the disk taken grows with the vectors, not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm.graphs import components, stored
from tripkit.session import session_conf

# Dimensions of a block at least.
BLOCK = 16
# Vectors in a pack; fewer if they are long, so that a pack stays at a few MB.
PACK, PACK_VALUES = 4096, 1 << 20


def _unit(lists, width: int) -> np.ndarray:
    """Vectors as rows of length one, shorter ones padded with zeros."""
    rows = np.zeros((len(lists), width))
    sizes = np.asarray(lists.value_lengths())
    rows[np.arange(width) < sizes[:, None]] = np.asarray(lists.flatten(), dtype=np.float64)
    # Scaling first keeps the squares of extreme components finite.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Blocks:
    """Rotated vectors cut into blocks, each with its share of the squared distance."""

    def __init__(self, width: int, cosine: float):
        self.cuts = np.linspace(0, width, max(1, width // BLOCK) + 1).astype(int)
        self.rotation = np.linalg.qr(np.random.default_rng(23).normal(size=(width, width)))[0]
        # A pair at the limit must not fall out of every block by rounding; single precision errs by less than this.
        self.budget = ((2 - 2 * cosine) * np.diff(self.cuts) / width + 4e-6).astype(np.float32)

    def sides(self, unit: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Two factors per block; one pack's first times another's second gives squared distances."""
        found, rotated = [], unit @ self.rotation
        for start, end in zip(self.cuts[:-1], self.cuts[1:]):
            part = rotated[:, start:end]
            norm, one = (part**2).sum(axis=1, keepdims=True), np.ones((len(part), 1))
            found.append((np.hstack((-2 * part, norm, one)).astype(np.float32),
                          np.ascontiguousarray(np.hstack((part, one, norm)).astype(np.float32).T)))
        return found


def _links(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """Smallest connected row of each row."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, i, label[j])
        np.minimum.at(new, j, label[i])
        new = new[new]
        if (new == label).all():
            return label
        label = new


class _Pack:
    def __init__(self, rows: pa.StructArray, width: int, blocks: Blocks):
        lists = rows.field("embedding")
        self.ids, self.sizes = rows.field("vec_id").to_numpy(), np.asarray(lists.value_lengths())
        self.unit = _unit(lists, width)
        self.sides = blocks.sides(self.unit)


def _close(a: _Pack, b: _Pack, blocks: Blocks, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of linked vectors, up to about a million pairs at a time."""
    step, n = 128, len(b.ids)
    distances = np.empty((step, n), dtype=np.float32)
    near, part = np.empty((2, step, n), dtype=bool)
    found, held = [], 0
    for at in range(0, len(a.ids), step):
        rows = min(step, len(a.ids) - at)
        near[:] = False
        for (left, _), (_, right), budget in zip(a.sides, b.sides, blocks.budget):
            np.matmul(left[at:at + rows], right, out=distances[:rows])
            near[:rows] |= np.less_equal(distances[:rows], budget, out=part[:rows])
        x, y = np.divmod(np.flatnonzero(near), n)
        x += at
        if a is b:
            once = a.ids[x] < a.ids[y]
            x, y = x[once], y[once]
        for c in range(0, len(x), 20_000):
            p, q = x[c:c + 20_000], y[c:c + 20_000]
            keep = (np.einsum("ij,ij->i", a.unit[p], b.unit[q]) >= cosine) & (a.sizes[p] == b.sizes[q])
            found.append((p[keep], q[keep]))
            held += len(found[-1][0])
        if held > 1_000_000:
            yield tuple(np.concatenate(side) for side in zip(*found))
            found, held = [], 0
    if found:
        yield tuple(np.concatenate(side) for side in zip(*found))


def _compare(width: int, cosine: float):
    blocks = Blocks(width, cosine)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, a = None, None
        for batch in batches:
            for i, (one, other) in enumerate(zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())):
                if one != number:
                    number, a = one, _Pack(batch.column("rows_a")[i].values, width, blocks)
                b = a if one == other else _Pack(batch.column("rows_b")[i].values, width, blocks)
                ids, shift = (a.ids, 0) if a is b else (np.concatenate((a.ids, b.ids)), len(a.ids))
                count, label = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
                for x, y in _close(a, b, blocks, cosine):
                    y = y + shift
                    count += np.bincount(np.concatenate((x, y)), minlength=len(ids))
                    label = _links(np.concatenate((x, np.arange(len(ids)))), np.concatenate((y, label)), len(ids))
                linked = np.flatnonzero(count)
                yield pa.record_batch([pa.array(ids[linked]), pa.array(count[linked]), pa.array(ids[label[linked]])],
                                      names=["vec_id", "links", "other"])
    return compare


def near_duplicates(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is ``cosine`` or more and group them.

    ``vectors`` has ``vec_id`` (unique) and ``embedding``; other columns are
    ignored. Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest vector reachable, itself included) and ``kept``
    (the vector is that one). Vectors that are NULL, empty, zero or hold a NULL
    or non-finite component link with nothing, nor do vectors of different
    lengths. An empty table gives no rows.

    Every two packs are compared, so time grows with the square of the number of
    vectors; a task holds a few packs, and returns link counts and one edge per vector,
    never its pairs.
    """
    value = F.col("embedding")
    usable = (value.isNotNull() & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(value, lambda x: x != 0))
    kind = "float" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "double"
    source = vectors.select(F.col("vec_id").cast("long"), value.cast(f"array<{kind}>").alias("embedding"))
    valid = source.where(F.coalesce(usable, F.lit(False)))
    n, width = valid.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not n:
        return vectors.select(F.col("vec_id").cast("long"), F.lit(0).cast("long").alias("n_links"),
                              F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    packs = -(-n // max(1, min(PACK, PACK_VALUES // width)))
    dealt = stored(valid.groupBy(F.expr(f"cast(pmod(xxhash64(vec_id), {packs}) as int)").alias("pack"))
                   .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("rows")), "packs")
    one, other = dealt.toDF("a", "rows_a"), dealt.toDF("b", "rows_b")
    # Of the two orders in which packs meet, each task gets about half.
    once = (F.col("a") == F.col("b")) | ((F.col("a") < F.col("b")) == ((F.col("a") + F.col("b")) % 2 == 0))
    with session_conf(vectors.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        found = stored(one.join(other.hint("shuffle_replicate_nl"), once)
                       .mapInArrow(_compare(width, cosine), "vec_id long, links long, other long"), "found")
    part = components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    return (source.select("vec_id").join(links, "vec_id", "left").join(part.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))

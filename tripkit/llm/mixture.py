"""Mix sources of documents to target weights by pivotal dependent rounding.

A source that is to fill twice its share of the mix needs fractional copies of its
documents. Documents are paired; words move at random from one to the other until
one of the two is taken whole or not at all, which leaves the pair's words as they
were and each document's chance equal to its fraction. The other one of each pair
goes on to the next pairing, in a tree over groups of bounded size, until one
document per source is left.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.llm import words
from tripkit.llm.graphs import stored

# Documents that one group of the tree pairs among themselves, on average.
GROUP_SIZE = 10_000

_OPEN = "doc_id long, source string, size long, source_size long, target double, base long, part double, node long"


def _count_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = np.concatenate([np.diff(found.bounds) for _, _, found in words.documents(batch)] or [np.zeros(0, int)])
    yield pa.record_batch({"doc_id": batch.column("doc_id"), "source": batch.column("source"), "size": sizes})


def source_targets(sizes: DataFrame, weights: Sequence[int], percent: int, most: int) -> DataFrame:
    """Words that each source is to give: source, source_size, target.

    ``weights`` repeat over the sources by code point, NULL last. Together the
    sources give ``percent`` percent of all words, but none more than ``most``
    times its own; what is left over goes to the others by weight. There is one row
    per source, which one task can order.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
               .withColumn("full", most * F.col("source_size").cast("double")))
    # Sources fill up in the order of full / weight. The words left per weight grow
    # while sources fill up and shrink afterwards: their maximum is the final share.
    everyone = Window.partitionBy()
    before = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everyone) * percent / 100 - F.coalesce(F.sum("full").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (sources.withColumn("share", left / weight_left)
            .withColumn("share", F.max("share").over(everyone))
            .select("source", "source_size", F.least("full", F.col("weight") * F.col("share")).alias("target")))


def _chances(doc_id: np.ndarray, other: np.ndarray, seed: int) -> np.ndarray:
    """Numbers in [0, 1) that depend on the pair of documents alone."""
    key = words.mix(doc_id.view(np.uint64) + np.uint64(seed)) ^ (other.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return (words.mix(key) >> np.uint64(11)) / 2.0**53


def _settle(doc_id: np.ndarray, size: np.ndarray, part: np.ndarray, seed: int) -> np.ndarray:
    """Round fractions to 0 or 1 pair by pair until at most one is left."""
    part = part.copy()
    left = np.flatnonzero((part > 0) & (part < 1))
    while len(left) > 1:
        a, b = left[0:len(left) - 1:2], left[1::2]
        mass_a, mass_b = part[a] * size[a], part[b] * size[b]
        # Words that can move to a, and those that can move to b.
        to_a, to_b = np.minimum(size[a] - mass_a, mass_b), np.minimum(mass_a, size[b] - mass_b)
        up = _chances(doc_id[a], doc_id[b], seed) * (to_a + to_b) < to_b
        # The one that reaches its end is set to it exactly, so that no rounding error lingers.
        a_full, b_empty = up & (size[a] - mass_a <= mass_b), up & (size[a] - mass_a > mass_b)
        a_empty, b_full = ~up & (mass_a <= size[b] - mass_b), ~up & (mass_a > size[b] - mass_b)
        part[a] = np.select([a_full, a_empty, b_empty], [1.0, 0.0, (mass_a + mass_b) / size[a]],
                            (mass_a + mass_b - size[b]) / size[a])
        part[b] = np.select([b_full, b_empty, a_empty], [1.0, 0.0, (mass_a + mass_b) / size[b]],
                            (mass_a + mass_b - size[a]) / size[b])
        part = np.clip(part, 0.0, 1.0)
        left = left[(part[left] > 0) & (part[left] < 1)]
    return part


def _settle_group(seed: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("size", "ascending")])
        # Neighbours by a hash of the id, so that no order of ids matters.
        doc_id = group.column("doc_id").fill_null(-1).to_numpy()
        group = group.take(np.argsort(words.mix(doc_id.view(np.uint64) + np.uint64(seed)), kind="stable"))
        doc_id = group.column("doc_id").fill_null(-1).to_numpy()
        part = _settle(doc_id, group.column("size").to_numpy().astype(float), group.column("part").to_numpy(), seed)
        return group.set_column(group.column_names.index("part"), "part", pa.array(part))
    return run


def mix(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), percent: int = 150, most: int = 2,
        seed: int = 0) -> DataFrame:
    """How often each document enters a mix of its sources.

    Returns doc_id, source, size (words), source_size, target (words its source is to
    give, see :func:`source_targets`), copies (whole ones) and taken (words, repeats
    counted). The words taken from a source equal its target to within a word: the one
    document per source that no partner is left for gives its first words only, beside
    its whole copies. Chances depend on ids and ``seed`` alone, so reruns agree.

    Groups hold about ``GROUP_SIZE`` documents whatever a source's size. A NULL or
    empty text has size 0 and is never taken; a NULL source is a source of its own.
    Repeated rows are documents of their own. Other columns are ignored.
    """
    sizes = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                               F.col("source").cast("string").alias("source"), "text")
                   .mapInArrow(words.per_batch(_count_words), "doc_id long, source string, size long"), "sizes")
    targets = source_targets(sizes, weights, percent, most).select(F.col("source").alias("_source"), "source_size", "target")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    n_groups = max(sizes.count() // GROUP_SIZE, 1)
    level = (sizes.join(targets, F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("base", F.floor(ratio))
             .withColumn("part", F.when(F.col("size") > 0, ratio - F.floor(ratio)).otherwise(0.0))
             .withColumn("node", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(n_groups)))
             .select("doc_id", "source", "size", "source_size", "target", "base", "part", "node"))
    done = None
    depth = 0
    while True:
        settled = stored(level.groupBy("source", "node").applyInArrow(_settle_group(seed + depth), _OPEN), f"level_{depth}")
        if n_groups == 1:
            break
        is_open = (F.col("part") > 0) & (F.col("part") < 1)
        whole = settled.where(~is_open)
        done = whole if done is None else done.unionByName(whole)
        n_groups, depth = max(n_groups // GROUP_SIZE, 1), depth + 1
        level = settled.where(is_open).withColumn("node", F.pmod("node", F.lit(n_groups)))
    done = settled if done is None else done.unionByName(settled)
    return done.select("doc_id", "source", "size", "source_size", "target",
                       (F.col("base") + F.floor("part")).alias("copies"),
                       (F.col("base") * F.col("size") + F.round(F.col("part") * F.col("size"))).cast("long").alias("taken"))

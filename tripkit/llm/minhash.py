"""Near-duplicate documents by b-bit MinHash.

Each document is the set of its distinct five-word shingles. 1024 minima per set
give band keys for the candidate search and, hashed to one bit each, a
128-byte signature whose agreement, corrected for chance collisions, estimates
the similarity. Estimates only discard pairs far below the threshold; every link
is confirmed on the full sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.llm import words
from tripkit.llm.graphs import components, stored

SHINGLE = 5
MINIMA, BITS = 1024, 1
# Five minima per band: at a similarity of 0.85 all 25 keys differ for one pair in two million.
BANDS, ROWS = 25, 5
LANES = MINIMA * BITS // 64
# Documents of one bucket that one task compares with each other.
TILE = 4096

_random = np.random.default_rng(11)
_FACTOR = (_random.integers(0, 2**31, MINIMA, dtype=np.uint32) << np.uint32(1)) | np.uint32(1)
_SHIFT = _random.integers(0, 2**32, MINIMA, dtype=np.uint32)
_BIT = words.mix(np.arange(1, MINIMA + 1, dtype=np.uint64))
_BAND = _random.integers(1, 2**63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)

SKETCH = ("doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, "
          + ", ".join(f"s{i} long" for i in range(LANES)))


def shingle_sets(step: words.Words) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each document; few words make one shingle."""
    hashes, bounds = step.runs(SHINGLE)
    sets = []
    for i in range(len(bounds) - 1):
        found = np.unique(hashes[bounds[i]:bounds[i + 1]])
        if not len(found) and step.bounds[i + 1] > step.bounds[i]:
            found = np.array([step.whole(i)], dtype=np.uint64)
        sets.append(found)
    return sets


def minima(found: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over one set."""
    low = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(low), 1024):
        part = low[None, at:at + 1024] * _FACTOR[:, None]
        part += _SHIFT[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def bits(least: np.ndarray) -> np.ndarray:
    """One bit of each minimum, independent between functions even if one shingle has many minima."""
    return (words.mix(least ^ _BIT) & np.uint64(1)).astype(np.uint8)


def _sketch(batch: pa.RecordBatch):
    ids = batch.column(0)
    for start, end, step in words.documents(batch, lower=True):
        sets = shingle_sets(step)
        least = np.stack([minima(s) for s in sets])
        low = np.stack([bits(x) for x in least]).reshape(len(sets), LANES, 64)
        lanes = np.packbits(low, axis=2, bitorder="little").view(np.uint64)[:, :, 0]
        keys = words.mix((least[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS).astype(np.uint64)
                          * _BAND).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
        of_set = [np.array([words.mix(s ^ np.uint64(salt)).sum(dtype=np.uint64) for s in sets])
                  for salt in (1, 2)]
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)),
                                         pa.array(words.signed(keys).ravel()))
        yield pa.record_batch(
            [ids.slice(start, end - start), pa.array([len(s) for s in sets], pa.int64()),
             *(pa.array(words.signed(x)) for x in of_set), lists,
             *(pa.array(words.signed(np.ascontiguousarray(lanes[:, i]))) for i in range(LANES))],
            names=["doc_id", "n_shingles", "set_a", "set_b", "bands", *(f"s{i}" for i in range(LANES))])


def sketches(docs: DataFrame) -> DataFrame:
    """One row per document: set size, set identity, band keys and packed signature."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(words.per_batch(_sketch), SKETCH)


def estimate(left: str, right: str) -> Column:
    """Similarity from the share of agreeing bits, corrected for chance."""
    agree = F.lit(MINIMA)
    for i in range(LANES):
        agree = agree - F.bit_count(F.col(f"{left}.s{i}").bitwiseXOR(F.col(f"{right}.s{i}")))
    chance = 0.5 ** BITS
    return (agree / MINIMA - chance) / (1 - chance)


def lowest_estimate(similarity: float) -> float:
    """Four standard deviations below the estimate expected at ``similarity``."""
    chance = 0.5 ** BITS
    agree = chance + (1 - chance) * similarity
    return similarity - 4 * math.sqrt(agree * (1 - agree) / MINIMA) / (1 - chance)


def _across(percent: int):
    """Likely pairs of one bucket's documents from different components.

    A pair that shares several buckets is reported in the first one only.
    """
    chance = 0.5 ** BITS
    most = int(MINIMA * (1 - chance) * (1 - lowest_estimate(percent / 100)))

    def across(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        band, low, high = (k.as_py() for k in key)
        ids, part, largest, salt, size = (table[c].to_numpy() for c in ("doc_id", "component", "largest", "salt", "n_shingles"))
        bands = np.asarray(table["bands"].combine_chunks().flatten()).reshape(-1, BANDS)
        lanes = np.stack([table[f"s{i}"].to_numpy() for i in range(LANES)])
        found: list[tuple[np.ndarray, np.ndarray]] = []
        minor = part != largest
        right = np.flatnonzero(salt == high)
        for at in range(0, len(ids), 256):
            left = np.flatnonzero(salt[at:at + 256] == low) + at
            near = (part[left][:, None] != part[right]) & (minor[left][:, None] | minor[right])
            if low == high:
                near &= left[:, None] < right
            sizes = size[left][:, None], size[right]
            near &= 100 * np.minimum(*sizes) >= percent * np.maximum(*sizes)
            x, y = np.nonzero(near)
            x, y = left[x], right[y]
            differ = np.zeros(len(x), dtype=np.int64)
            for lane in lanes:
                differ += np.bitwise_count(lane[x] ^ lane[y])
            x, y = x[differ <= most], y[differ <= most]
            shared = bands[x] == bands[y]
            own = bands[x, shared.argmax(axis=1)] == band
            found.append((x[own], y[own]))
        x, y = (ids[np.concatenate(f)] for f in zip(*found))
        return pa.table({"a": np.minimum(x, y), "b": np.maximum(x, y)})
    return across


def _confirm(percent: int):
    def confirm(batch: pa.RecordBatch):
        kept = np.zeros(batch.num_rows, dtype=bool)
        sets = [[s for _, _, step in words.documents(batch, column, lower=True)
                 for s in shingle_sets(step)] for column in ("text_a", "text_b")]
        for i, (a, b) in enumerate(zip(*sets)):
            both = np.concatenate((a, b))
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            kept[i] = shared and 100 * shared >= percent * (len(both) - shared)
        yield batch.select(["a", "b"]).filter(pa.array(kept))
    return words.per_batch(confirm)


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    joined = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
              .select("a", "b", "text_a", "text_b"))
    return joined.mapInArrow(_confirm(percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more.

    Two documents are linked if 100 * shared shingles >= percent * all their
    shingles. Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest
    document reachable over links, itself included) and ``kept`` (the document
    is that smallest one). Texts compare in lower case (A-Z). A NULL text, or
    one without words, has no shingles and no links. ``doc_id`` must be unique
    and not NULL; other columns are ignored; no rows give no rows.

    Documents with equal sets count as one in the search. In each band bucket
    all compare with the bucket's smallest document first. Where a bucket still
    holds several components, every document outside its largest one compares
    with all those of other components: what is left unchecked lies inside one
    component, so no connection is lost. Those comparisons run on packed
    signatures, in tiles of bounded size, and only likely pairs leave a task.
    """
    sketch = stored(sketches(docs), "sketches")
    identity = ["set_a", "set_b", "n_shingles"]
    classes = sketch.where("n_shingles > 0").groupBy(*identity).agg(F.min("doc_id").alias("first_id"))
    member = stored(sketch.select("doc_id", *identity).join(classes, identity, "left")
                    .select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")),
                    "members")
    # Different sets can only reach the threshold if one of them has enough shingles.
    least = percent // (100 - percent)
    first = (sketch.where(F.col("n_shingles") >= least)
             .join(member.where("doc_id = first_id").select("doc_id"), "doc_id", "left_semi"))
    bucket = first.select(F.explode("bands").alias("band"), "doc_id")
    shared = bucket.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    bucket = stored(bucket.join(shared, "band").select("band", "doc_id", "hub"), "buckets")
    signature = stored(first.join(bucket.select("doc_id").distinct(), "doc_id", "left_semi")
                       .select("doc_id", "bands", F.struct("n_shingles", *(f"s{i}" for i in range(LANES))).alias("of")),
                       "signatures")
    packed = signature.select("doc_id", "of")
    # Asking for a shuffle keeps the cost per document the same at every size.
    texts = stored(docs.select(F.col("doc_id").cast("long"), "text")
                   .join(signature.select("doc_id").hint("merge"), "doc_id", "left_semi"), "texts")

    def likely(pairs: DataFrame) -> DataFrame:
        sizes = F.col("of_a.n_shingles"), F.col("of_b.n_shingles")
        return (pairs.join(packed.toDF("a", "of_a"), "a").join(packed.toDF("b", "of_b"), "b")
                .where(100 * F.least(*sizes) >= percent * F.greatest(*sizes))
                .where(estimate("of_a", "of_b") >= lowest_estimate(percent / 100)).select("a", "b"))

    to_hub = bucket.where("doc_id > hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = stored(confirmed(likely(to_hub), texts, percent), "confirmed")
    part = components(links)

    named = (bucket.join(part, bucket.doc_id == part.node, "left")
             .select("band", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    sizes = named.groupBy("band", "component").agg(F.count("*").alias("n"))
    largest = (sizes.groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                                         F.count("*").alias("parts")).where("parts > 1"))
    tiled = (named.join(largest.join(sizes.groupBy("band").agg(F.sum("n").alias("n")), "band"), "band")
             .select("band", "doc_id", "component", "largest", F.ceil(F.col("n") / TILE).cast("int").alias("tiles"))
             .withColumn("salt", F.expr("cast(pmod(xxhash64(doc_id), tiles) as int)"))
             .withColumn("with", F.explode(F.expr("sequence(0, tiles - 1)")))
             .select("band", F.least("salt", "with").alias("low"), F.greatest("salt", "with").alias("high"),
                     "salt", "doc_id", "component", "largest"))
    rest = (tiled.join(signature.select("doc_id", "bands", "of.*"), "doc_id").groupBy("band", "low", "high")
            .applyInArrow(_across(percent), "a long, b long").join(to_hub, ["a", "b"], "left_anti"))
    links = links.unionByName(confirmed(rest, texts, percent))
    part = components(links)
    return (member.join(part, member.first_id == part.node, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))

"""Ranked lexical search: the best documents of every item by the terms they share.

Each document's term impacts fold into a sketch: a short row of numbers in which
every term falls on one coordinate by its hash and only the largest impact of a
coordinate stays. The coordinates of an item's terms then add up to an upper
bound of its score, for all items and a block of documents in one matrix product.
Documents are rescored exactly in the order of their bounds until the bounds fall
below the score of the item's last place, so the ranking is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.llm import words

COORDINATES = 1024
# Documents whose sketches are held at a time, and terms of the items searched in one pass.
SKETCHED = 1024
PASS_TERMS = 200_000

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_TERM_BYTES = np.full(256, 32, dtype=np.uint8)
_TERM_BYTES[128:] = np.arange(128, 256)
for _first, _last in (b"09", b"AZ", b"az"):
    _TERM_BYTES[_first:_last + 1] = np.arange(_first, _last + 1)
_TERM_BYTES[65:91] += 32


def _terms(batch: pa.RecordBatch) -> Iterator[tuple[int, int, words.Words]]:
    """Terms of the ``text`` column as words: lower case, everything between them blank."""
    texts = batch.column("text").cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if data is not None:
        blanked = _TERM_BYTES[np.frombuffer(data, dtype=np.uint8)]
        texts = pa.LargeStringArray.from_buffers(len(texts), offsets, pa.py_buffer(blanked), None, 0, texts.offset)
    yield from words.documents(pa.record_batch({"text": texts}))


def _item_terms(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for first, last, found in _terms(batch):
        items = batch.column("item_id").slice(first, last - first)
        owner = np.repeat(np.arange(last - first), np.diff(found.bounds))
        yield pa.record_batch({"item_id": items.take(pa.array(owner)), "term": words.signed(found.hashes)})


class _Items:
    """Items of one pass: their ids, distinct terms (sorted hashes) and terms per item."""

    def __init__(self, rows: list):
        self.ids = sorted({r.item_id for r in rows}, key=lambda i: (i is not None, i))
        place = {item: i for i, item in enumerate(self.ids)}
        hashes = np.array([r.term for r in rows], dtype=np.int64).view(np.uint64)
        self.terms, term = np.unique(hashes, return_inverse=True)
        owner = np.array([place[r.item_id] for r in rows])
        order = np.lexsort((term, owner))
        self.term = term[order]
        self.bounds = np.searchsorted(owner[order], np.arange(len(self.ids) + 1))

    def occurrences(self, found: words.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, term and count of each wanted term, sorted by document and term."""
        at = np.minimum(np.searchsorted(self.terms, found.hashes), len(self.terms) - 1)
        wanted = self.terms[at] == found.hashes
        doc = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))[wanted]
        pair, count = np.unique(doc * len(self.terms) + at[wanted], return_counts=True)
        return pair // len(self.terms), pair % len(self.terms), count


def _statistics(items: _Items):
    """Sums of a partition: documents and terms in all, and documents per wanted term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(items.terms) + 2, dtype=np.int64)
        for batch in batches:
            for _, _, found in _terms(batch):
                sums[-2] += np.count_nonzero(np.diff(found.bounds))
                sums[-1] += found.bounds[-1]
                sums[:-2] += np.bincount(items.occurrences(found)[1], minlength=len(items.terms))
        used = np.flatnonzero(sums)
        yield pa.record_batch({"place": used, "total": sums[used]})
    return run


class _Ranking:
    """Best documents per item found so far in one partition."""

    def __init__(self, items: _Items, best: int):
        self.items, self.best = items, best
        self.score = np.zeros((len(items.ids), best), dtype=np.int64)
        self.doc = np.full((len(items.ids), best), np.iinfo(np.int64).max)

    def add(self, item: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        """Merge exact scores, one row of candidates per listed item."""
        scores = np.concatenate((self.score[item], score), axis=1)
        docs = np.concatenate((self.doc[item], doc), axis=1)
        keep = np.lexsort((docs, -scores), axis=1)[:, :self.best]
        self.score[item] = np.take_along_axis(scores, keep, axis=1)
        self.doc[item] = np.take_along_axis(docs, keep, axis=1)

    def rescore(self, bound: np.ndarray, ids: np.ndarray, pair: np.ndarray, impact: np.ndarray) -> None:
        """Score documents exactly by descending bound (items x documents).

        ``pair`` holds document * terms + term, sorted, and ``impact`` its share of a score.
        """
        items, n_terms = self.items, len(self.items.terms)
        order = np.argsort(-bound, axis=1, kind="stable")
        for start in range(0, bound.shape[1], self.best):
            block = order[:, start:start + self.best]
            # An equal bound may still win its place by a smaller id.
            active = np.flatnonzero(bound[np.arange(len(bound)), block[:, 0]] >= np.maximum(self.score[:, -1], 1))
            if not len(active):
                return
            block = block[active]
            sizes = np.diff(items.bounds)[active]
            # One row per item and term, one column per document of the block.
            row = np.repeat(np.arange(len(active)), sizes)
            first = np.cumsum(sizes) - sizes
            term = items.term[np.arange(len(row)) + np.repeat(items.bounds[active] - first, sizes)]
            wanted = block[row] * n_terms + term[:, None]
            at = np.minimum(np.searchsorted(pair, wanted), len(pair) - 1)
            self.add(active, ids[block], np.add.reduceat(np.where(pair[at] == wanted, impact[at], 0), first, axis=0))


def _search(items: _Items, weight: np.ndarray, n_docs: int, n_words: int, best: int):
    """Best documents per item of one partition."""
    coordinate = (words.mix(items.terms) % np.uint64(COORDINATES)).astype(np.int64)
    owner = np.repeat(np.arange(len(items.ids)), np.diff(items.bounds))
    lookup = np.zeros((len(items.ids), COORDINATES))
    np.add.at(lookup, (owner, coordinate[items.term]), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = _Ranking(items, best)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, last, found in _terms(batch):
                doc, term, count = items.occurrences(found)
                length = 50 + 50 * np.diff(found.bounds).astype(np.int64) * n_docs // max(n_words, 1)
                impact = weight[term] * (1_000_000_000 * count // (1000 * count + 20 * length[doc]))
                for start in range(0, last - first, SKETCHED):
                    end = min(start + SKETCHED, last - first)
                    part = slice(*np.searchsorted(doc, (start, end)))
                    if part.start == part.stop:
                        continue
                    sketch = np.zeros((end - start, COORDINATES))
                    np.maximum.at(sketch, (doc[part] - start, coordinate[term[part]]), impact[part])
                    ranking.rescore(lookup @ sketch.T, ids[first + start:first + end],
                                    (doc[part] - start) * len(items.terms) + term[part], impact[part])
        item, place = np.nonzero(ranking.score)
        yield pa.record_batch({"item": item, "doc_id": ranking.doc[item, place], "score": ranking.score[item, place]})
    return run


def _ranked(docs: DataFrame, items: _Items, best: int) -> DataFrame:
    spark = docs.sparkSession
    sums = np.zeros(len(items.terms) + 2, dtype=np.int64)
    for row in (docs.select("text").mapInArrow(_statistics(items), "place long, total long")
                .groupBy("place").agg(F.sum("total").alias("total")).collect()):
        sums[row.place] = row.total
    n_docs, n_words = int(sums[-2]), int(sums[-1])
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in sums[:-2]])
    found = docs.select("doc_id", "text").mapInArrow(_search(items, weight, n_docs, n_words, best),
                                                     "item long, doc_id long, score long")
    names = spark.createDataFrame(list(enumerate(items.ids)), "item long, item_id long")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return (found.withColumn("rank", place).where(F.col("rank") <= best).join(F.broadcast(names), "item")
            .select("item_id", "rank", "doc_id", "score"))


def search(docs: DataFrame, items: DataFrame, best: int = 50) -> DataFrame:
    """The ``best`` highest-scoring documents of every item: item_id, rank, doc_id and score.

    Terms, weights and scores: an item's distinct terms weigh
    w = floor(1000 ln((2N + 2) / (2 df + 1))) and add w * (10^9 tf div (1000 tf + 20 m))
    each, where m = 50 + 50 n N div L corrects for the document's length n. Only
    scores above 0 count; equal scores rank by doc_id. Documents are read twice and
    never shuffled: a task hands on at most ``best`` rows per item. Terms are
    compared by 64-bit hashes. Items are searched in passes of about ``PASS_TERMS``
    terms, so their number is not limited.

    A NULL or empty text has no terms. Rows of one item_id (NULL included) are one
    item. Rows without a doc_id are left out; every other row is a document of
    its own, repeated rows too. Other columns are ignored.
    """
    docs = docs.where("doc_id is not null")
    terms = (items.select(F.col("item_id").cast("long").alias("item_id"), "text")
             .mapInArrow(words.per_batch(_item_terms), "item_id long, term long").distinct())
    passes = math.ceil(terms.count() / PASS_TERMS)
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for i in range(passes):
        rows = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).collect()
        if rows:
            result = result.unionByName(_ranked(docs, _Items(rows), best))
    return result

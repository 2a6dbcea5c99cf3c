"""Document quality learned from preference pairs (Bradley-Terry).

A pair says that one document is better than another. The score is linear in
measures of the text and is fitted by logistic loss on the difference of the
pair's measures; the accept threshold is a quantile of the training scores.

Every labelled document is used. Tasks sum up what each step needs over their
rows, and only those sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.llm import words
from tripkit.llm.graphs import stored

# Groups in which the documents of a kind are numbered.
GROUPS = 1024

_CLASSES = {"lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "other": range(128, 256)}
_CLASS = np.zeros(256, dtype=np.int64)
for _at, _bytes in enumerate(_CLASSES.values(), 1):
    _CLASS[list(_bytes)] = _at
# Each ASCII mark counts on its own.
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASS[_MARKS] = np.arange(len(_MARKS)) + len(_CLASSES) + 1
KINDS = len(_CLASSES) + len(_MARKS) + 1
MEASURES = KINDS + 6


def measure(step: words.Words) -> np.ndarray:
    """One row of measures per document: characters by kind, words and repetition."""
    rows = np.zeros((len(step.bounds) - 1, MEASURES), dtype=np.float32)
    sizes = step.ends - step.starts
    for i, (a, b) in enumerate(zip(step.bounds[:-1], step.bounds[1:])):
        if a == b:
            continue
        kinds = np.bincount(_CLASS[step.data[step.starts[a]:step.ends[b - 1]]], minlength=KINDS)
        rows[i, :KINDS] = np.sqrt(kinds / kinds.sum())
        own, lines = step.hashes[a:b], kinds[0]
        pairs = own[:-1] * np.uint64(3) + own[1:]
        rows[i, KINDS:] = (np.log1p(b - a), sizes[a:b].mean() / 10, sizes[a:b].std() / 10,
                           len(np.unique(own)) / (b - a), len(np.unique(pairs)) / (b - a), lines / (b - a))
    return rows


def _measured(batch: pa.RecordBatch):
    for start, end, step in words.documents(batch):
        rows = measure(step)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, MEASURES, dtype=np.int32)), pa.array(rows.ravel()))
        yield pa.record_batch([batch.column(0).slice(start, end - start), lists], names=["doc_id", "measures"])


@dataclass
class Preference:
    """A fitted score: sigmoid of slope * (weights . standardised measures - threshold)."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0
    slope: float = 1.0

    def standard(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.scale, -8, 8)

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.standard(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (self.raw(rows) - self.threshold), -35, 35)))


def _summed(frame: DataFrame, part: Callable[..., np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over the rows of ``frame``, whose columns are arrays of equal length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + part(*(np.asarray(c.flatten(), dtype=np.float64).reshape(batch.num_rows, -1) for c in batch.columns))
        if np.ndim(total):
            yield pa.record_batch([pa.array([total.ravel().astype(float).tolist()])], names=["total"])
    return np.sum([row.total for row in frame.mapInArrow(run, "total array<double>").collect()], axis=0)


def _pairs(known: DataFrame) -> DataFrame:
    """Pairs of one good and one bad document, as many as the commoner kind has.

    Both kinds are numbered in the order of a hash. The rarer one starts over at its end,
    so every document is in a pair.
    """
    group = F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS)).alias("group")
    known = known.select("*", group)
    sizes = known.groupBy("good", "group").count()
    before = Window.partitionBy("good").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("good", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    order = Window.partitionBy("good", "group").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    numbered = (known.withColumn("at", F.row_number().over(order)).join(F.broadcast(starts), ["good", "group"])
                .select("good", "measures", (F.col("start") + F.col("at") - 1).alias("at")))
    count = {r.good: r.n for r in sizes.groupBy("good").agg(F.sum("count").alias("n")).collect()}
    fewer = min(count.values())
    sides = [numbered.where(F.col("good") == good).select(F.pmod("at", F.lit(fewer)).alias("at"), F.col("measures").alias(name))
             for good, name in ((True, "better"), (False, "worse"))]
    return sides[0].join(sides[1], "at").select("better", "worse")


def fit(known: DataFrame) -> Preference:
    """Fit the score on pairs of one good and one bad document.

    ``known`` is a stored table of ``doc_id``, ``measures`` and ``good``. Without
    documents of both kinds there is nothing to prefer and every score is one half.
    """
    if known.select("good").distinct().count() < 2:
        return Preference(np.zeros(MEASURES), np.ones(MEASURES), np.zeros(MEASURES))
    n, *total = _summed(known.select("measures"), lambda x: np.concatenate(([len(x)], x.sum(axis=0))))
    mean = np.array(total) / n
    spread = np.sqrt(_summed(known.select("measures"), lambda x: ((x - mean)**2).sum(axis=0)) / n)
    model = Preference(mean, spread + 1e-3, np.zeros(MEASURES))
    pairs = stored(_pairs(known), "pairs")
    for _ in range(12):  # Newton steps on the penalised logistic loss
        weights = model.weights

        def slopes(better: np.ndarray, worse: np.ndarray) -> np.ndarray:
            difference = model.standard(better) - model.standard(worse)
            right = 1 / (1 + np.exp(-np.clip(difference @ weights, -35, 35)))
            curve = (difference.T * (right * (1 - right))) @ difference
            return np.vstack((difference.T @ (right - 1), curve, np.full(MEASURES, len(right))))
        gradient, *curve, count = _summed(pairs, slopes).reshape(-1, MEASURES)
        step = np.linalg.solve(np.array(curve) / count[0] + 1e-3 * np.eye(MEASURES), gradient / count[0] + 1e-3 * weights)
        model.weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    _set_threshold(model, known)
    return model


def _set_threshold(model: Preference, known: DataFrame) -> None:
    """Accept from the quantile of the scores at which the fewest documents are judged wrong."""
    def scored(batch: pa.RecordBatch):
        rows = np.asarray(batch.column(0).flatten(), dtype=np.float64).reshape(-1, MEASURES)
        yield pa.record_batch([pa.array(model.raw(rows)), batch.column(1)], names=["raw", "good"])
    raw = stored(known.select("measures", "good").mapInArrow(words.per_batch(scored), "raw double, good boolean"), "raw")
    quantiles, deviation = raw.agg(F.percentile_approx("raw", np.linspace(0, 1, 1001).tolist()), F.stddev_pop("raw")).first()
    quantiles = np.unique(quantiles)
    cuts = (quantiles[1:] + quantiles[:-1]) / 2 if len(quantiles) > 1 else quantiles

    def wrong(rows: np.ndarray) -> np.ndarray:
        """By cut, the good documents below it and the bad ones from it on."""
        place, good = np.searchsorted(cuts, rows[:, 0], side="right"), rows[:, 1] == 1
        below = [np.bincount(place[kind], minlength=len(cuts) + 1).cumsum() for kind in (good, ~good)]
        return (below[0] + below[1][-1] - below[1])[:-1]
    errors = _summed(raw.select(F.array("raw", F.col("good").cast("double"))), wrong)
    model.threshold = float(cuts[errors == errors.min()].mean())
    model.slope = 4 / max(deviation, 1e-6)


def quality_scores(docs: DataFrame, labels: DataFrame, training: str = "true") -> DataFrame:
    """Score the quality of every whole text between 0 and 1.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, NULL unknown);
    ``training`` is a condition on ``doc_id`` that says which labels may be
    used; all of those are. Returns ``doc_id``, ``score`` and
    ``predicted`` (1 from a score of one half on). A NULL or empty text has
    measures of zero and is scored like any other. Repeated documents get a row
    each; columns other than ``doc_id`` and ``text`` are ignored.
    """
    measured = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        words.per_batch(_measured), "doc_id long, measures array<float>"), "measures")
    marked = (labels.where("quality is not null").where(training)
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg((F.max("quality") == 1).alias("good")))
    model = fit(stored(measured.join(marked, "doc_id"), "known"))

    def run(batch: pa.RecordBatch):
        of = np.asarray(batch.column(1).flatten(), dtype=np.float64).reshape(-1, MEASURES)
        score = model.score(of)
        yield pa.record_batch([batch.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                              names=["doc_id", "score", "predicted"])
    return measured.mapInArrow(words.per_batch(run), "doc_id long, score double, predicted int")

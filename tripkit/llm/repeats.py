"""Removal of passages that occur more than once, by de Bruijn compaction.

Every run of ``size`` consecutive words is an edge of a de Bruijn graph. Edges
that follow each other and share their anchor (the smallest hash of the short
word runs inside them) form a path, so a text is a chain of a few paths per
hundred words. Paths that occur again as a whole stay compact. Only where paths
with the same anchor differ, the graph branches and single edges are compared.
Source coordinates then mark the repeated spans.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm import words
from tripkit.llm.graphs import stored

# Words of the runs among which an edge's anchor is chosen.
ANCHOR = 8

PATH = "doc_id long, start int, edges int, anchor long, path long, loops boolean"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def paths(step: words.Words, size: int):
    """Paths of a few documents: document, first edge, edges, anchor, hash and loops.

    ``loops`` says that an edge occurs twice in the path itself.
    """
    within = min(ANCHOR, size)
    edge, bounds = step.runs(size)
    counts = np.diff(bounds)
    if not len(edge):
        return None
    short, short_bounds = step.runs(within)
    doc = np.repeat(np.arange(len(counts)), counts)
    position = np.arange(len(edge)) - bounds[doc]
    anchor = _smallest(short, size - within + 1)[short_bounds[doc] + position]
    new = np.ones(len(edge), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(edge)))
    start = step.bounds[doc[first]] + position[first]
    whole = words.span_hashes(step.hashes, start, start + length + size - 1)
    loops = np.zeros(len(first), dtype=bool)
    ordered = np.sort(edge)
    if len(twice := np.unique(ordered[1:][ordered[1:] == ordered[:-1]])):
        at = np.searchsorted(twice, edge)
        some = np.flatnonzero(twice[np.minimum(at, len(twice) - 1)] == edge)
        of = np.cumsum(new)[some] - 1
        order = np.lexsort((edge[some], of))
        a, b = order[:-1], order[1:]
        loops[of[a[(of[a] == of[b]) & (edge[some][a] == edge[some][b])]]] = True
    return doc[first], position[first], length, anchor[first], whole, loops


def _paths(size: int):
    def run(batch: pa.RecordBatch):
        for start, _, step in words.documents(batch):
            if found := paths(step, size):
                doc, position, length, anchor, whole, loops = found
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(doc + start)), pa.array(position, pa.int32()), pa.array(length, pa.int32()),
                     pa.array(words.signed(anchor)), pa.array(words.signed(whole)), pa.array(loops)],
                    names=["doc_id", "start", "edges", "anchor", "path", "loops"])
    return words.per_batch(run)


def _edges(size: int):
    """Single edges of the listed paths, each with the number of times its path occurs."""
    def run(batch: pa.RecordBatch):
        spans = batch.column(2)
        for row, _, step in words.documents(batch):
            hashes, bounds = step.runs(size)
            for i in range(len(bounds) - 1):
                for span in np.array([[s["start"], s["edges"], s["times"]] for s in spans[row + i].as_py()]).reshape(-1, 3)[None]:
                    at = np.repeat(span[:, 0], span[:, 1]) + np.arange(span[:, 1].sum()) - np.repeat(
                        np.cumsum(span[:, 1]) - span[:, 1], span[:, 1])
                    yield pa.record_batch(
                        [pa.array(words.signed(hashes[bounds[i] + at])), pa.array(np.full(len(at), batch.column(0)[row + i].as_py())),
                         pa.array(at, pa.int32()), pa.array(np.repeat(span[:, 2], span[:, 1]))],
                        names=["edge", "doc_id", "start", "times"])
    return words.per_batch(run)


def _cut(size: int, keep_layout: bool):
    def run(batch: pa.RecordBatch):
        spans = batch.column(2)
        for row, end, step in words.documents(batch):
            texts, removed = [], []
            for i in range(end - row):
                a, b = step.bounds[i], step.bounds[i + 1]
                gone = np.zeros(b - a + 1, dtype=np.int64)
                for span in spans[row + i].as_py() or ():
                    gone[span["start"]] += 1
                    gone[span["start"] + span["edges"] + size - 1] -= 1
                kept = np.cumsum(gone[:-1]) == 0
                removed.append(int(len(kept) - kept.sum()))
                if keep_layout and not removed[-1]:
                    texts.append(batch.column(1)[row + i].as_py())
                    continue
                data = step.data[step.starts[a]:step.ends[b - 1]].tobytes() if b > a else b""
                texts.append(b" ".join([w for w, k in zip(data.split(), kept) if k]).decode())
            yield pa.record_batch([batch.column(0).slice(row, end - row), pa.array(np.diff(step.bounds), pa.int64()),
                                   pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                                  names=["doc_id", "n_words", "n_removed", "text"])
    return words.per_batch(run)


def without_repeats(docs: DataFrame, size: int = 35, keep_layout: bool = False) -> DataFrame:
    """Remove every word inside a run of ``size`` words that also starts elsewhere.

    Elsewhere means another document or another place of the same one; all
    copies lose the words. Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``text``: the kept words joined by single blanks or, with ``keep_layout``,
    the unchanged text where nothing was removed. Words compare exactly. A NULL
    text has no words, and one shorter than ``size`` loses nothing. ``doc_id``
    must be unique and not NULL; other columns are ignored.

    Counts aggregate before each shuffle, so a passage found in very many
    documents is no hot key.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    path = stored(docs.mapInArrow(_paths(size), PATH), "paths")
    anchors = (path.groupBy("anchor").agg(F.count("*").alias("n"), F.min("path").alias("low"), F.max("path").alias("high"),
                                          F.max("loops").alias("loops")).where("n > 1 or loops")
               .select("anchor", F.expr("low <> high or loops").alias("branches")))
    again = stored(path.drop("loops").join(anchors, "anchor"), "repeated_anchors")
    branch = stored(again.where("branches").groupBy("anchor", "path", "edges")
                    .agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "start")).alias("first")), "branches")
    single = branch.select("first.doc_id", F.struct("first.start", "edges", "times").alias("span"))
    single = single.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    edge = stored(docs.join(single, "doc_id").select("doc_id", "text", "spans").mapInArrow(
        _edges(size), "edge long, doc_id long, start int, times long"), "edges")
    repeated = edge.groupBy("edge").agg(F.sum("times").alias("n")).where("n > 1").select("edge")
    whole = again.join(branch.where("times > 1").select("anchor", "path", "edges"), ["anchor", "path", "edges"], "left_semi")
    span = (again.where("not branches").select("doc_id", "start", "edges")
            .unionByName(whole.select("doc_id", "start", "edges"))
            .unionByName(edge.where("times = 1").join(repeated, "edge", "left_semi")
                         .select("doc_id", "start", F.lit(1).alias("edges"))))
    # A document has at most one span per word.
    spans = span.groupBy("doc_id").agg(F.collect_list(F.struct("start", "edges")).alias("spans"))
    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut(size, keep_layout), "doc_id long, n_words long, n_removed long, text string")

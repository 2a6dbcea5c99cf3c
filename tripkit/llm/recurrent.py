"""Document log-likelihood under a gated recurrent language model.

The output softmax is factored: from everything before it in the document the
network predicts the class of the next token, and with a second softmax the word
within its class. The most frequent words form classes by rank. All others form
classes by their last two bytes, so unknown words have one too; inside those a word
has the probability given by its count in the whole training corpus.

Spark tasks train copies of the network on all training documents. After each round
the copies are averaged, weighted by the tokens they have seen.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm import words
from tripkit.llm.graphs import stored

# Classes of frequent words and words in each; classes of word endings.
GROUPS, MEMBERS, ENDINGS = 16, 64, 64
LISTED = GROUPS * MEMBERS
# A token's code is its rank, the code of its ending, or the end of the document.
END = LISTED + ENDINGS
CLASSES = GROUPS + ENDINGS + 1
HIDDEN = 24
LANES = 2048
# Training: window of back-propagation, most parallel lanes, updates that a task makes at
# least if it can, and tokens that it holds.
WINDOW, TRAIN_LANES, UPDATES, CHUNK = 32, 512, 150, 4_000_000
# Sixteenths of the documents that each round learns from, and its rate.
ROUNDS = ((range(0, 1), 0.01), (range(1, 4), 0.006), (range(4, 16), 0.003))
# Copies of the network that are averaged at once, and pieces that they are cut into.
AVERAGED, PIECES = 64, 16
# Most frequent words whose counts every task holds; the rest are joined.
FREQUENT = 1 << 18
# Distinct words a task counts before it hands them on.
HELD = 4_000_000

END_HASH, END_ENDING = np.uint64(1), 0
_CLASS = np.concatenate((np.arange(LISTED) // MEMBERS, np.arange(GROUPS, CLASSES)))
_LOWER = np.arange(256, dtype=np.int64)
_LOWER[65:91] += 32


def endings(step: words.Words) -> np.ndarray:
    """Code of each word's last two bytes in lower case."""
    last = _LOWER[step.data[step.ends - 1]]
    before = np.where(step.ends - step.starts > 1, _LOWER[step.data[np.maximum(step.ends - 2, 0)]], 0)
    return before * 256 + last


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of each word and of the end token."""
    held: list[tuple[np.ndarray, ...]] = []

    def merged() -> pa.RecordBatch:
        key, ending, count = (np.concatenate(x) for x in zip(*held))
        unique, at, of = np.unique(key, return_index=True, return_inverse=True)
        held.clear()
        return pa.record_batch([pa.array(words.signed(unique)), pa.array(ending[at], pa.int32()),
                                pa.array(np.bincount(of, weights=count).astype(np.int64))], names=["word", "ending", "n"])
    for batch in batches:
        for start, end, step in words.documents(batch, lower=True):
            unique, at, count = np.unique(step.hashes, return_index=True, return_counts=True)
            held += [(unique, endings(step)[at], count),
                     (np.array([END_HASH]), np.array([END_ENDING]), np.array([end - start]))]
            if sum(len(h[0]) for h in held) > HELD:
                yield merged()
    if held:
        yield merged()


class Network:
    """Weights of the gated unit and of both softmax layers."""

    SHAPES = ((END + 1, 3 * HIDDEN), (HIDDEN, 3 * HIDDEN), (3 * HIDDEN,), (HIDDEN, CLASSES), (CLASSES,),
              (GROUPS, HIDDEN, MEMBERS), (GROUPS, MEMBERS))

    def __init__(self, weights: np.ndarray):
        """``weights`` holds all layers one after another."""
        cuts = np.cumsum([int(np.prod(shape)) for shape in self.SHAPES])
        self.layers = [part.reshape(shape) for part, shape in zip(np.split(weights, cuts[:-1]), self.SHAPES)]
        self.into, self.across, self.bias, self.out, self.out_bias, self.inner, self.inner_bias = self.layers

    @staticmethod
    def fresh(class_log: np.ndarray, word_log: np.ndarray) -> Network:
        """A network that predicts every token by its share of the corpus, given as logarithms."""
        random = np.random.default_rng(17)
        net = Network(np.zeros(sum(int(np.prod(shape)) for shape in Network.SHAPES), np.float32))
        for layer in (net.into, net.across):
            layer[:] = random.normal(size=layer.shape) * 0.15
        words_of = word_log.reshape(GROUPS, MEMBERS)
        net.out_bias[:], net.inner_bias[:] = class_log - class_log.max(), words_of - words_of.max(axis=1, keepdims=True)
        return net

    def weights(self) -> np.ndarray:
        return np.concatenate([layer.ravel() for layer in self.layers])

    def inputs(self, x: np.ndarray) -> np.ndarray:
        """What tokens (steps x lanes) add to the gates, as steps x gates x lanes."""
        return np.ascontiguousarray((self.into[x] + self.bias).transpose(0, 2, 1))

    def step(self, h: np.ndarray, a: np.ndarray) -> tuple[np.ndarray, ...]:
        """Next state (units x lanes), with the gates that training needs."""
        u = self.across.T @ h
        gates = 1 / (1 + np.exp(-(a[:2 * HIDDEN] + u[:2 * HIDDEN])))
        keep, reset, inner = gates[:HIDDEN], gates[HIDDEN:], u[2 * HIDDEN:]
        new = np.tanh(a[2 * HIDDEN:] + reset * inner)
        return new + keep * (h - new), keep, reset, new, inner

    def outputs(self, h: np.ndarray, y: np.ndarray, grads: list[np.ndarray] | None = None
                ) -> tuple[np.ndarray, np.ndarray | None]:
        """Log probability of each token ``y`` after state ``h``; with ``grads``, also the error of ``h``."""
        log_p, error = _softmax(self.out, self.out_bias, h, _CLASS[y])
        back = _learn(self.out, h, error, len(y), grads[3], grads[4]) if grads else None
        order = np.argsort(y, kind="stable")
        cuts = np.searchsorted(y[order], np.arange(GROUPS + 1) * MEMBERS)
        for group in np.flatnonzero(np.diff(cuts)):
            at = order[cuts[group]:cuts[group + 1]]
            state = h[:, at]
            found, error = _softmax(self.inner[group], self.inner_bias[group], state, y[at] % MEMBERS)
            log_p[at] += found
            if grads:
                back[:, at] += _learn(self.inner[group], state, error, len(y), grads[5][group], grads[6][group])
        return log_p, back


def _softmax(weights: np.ndarray, bias: np.ndarray, h: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of the wanted row of each column, and the derivative of its negative."""
    z = weights.T @ h
    z += bias[:, None]
    np.minimum(z, 80, out=z)
    columns = np.arange(len(wanted))
    log_p = z[wanted, columns]
    np.exp(z, out=z)
    total = z.sum(axis=0)
    log_p -= np.log(total)
    z /= total
    z[wanted, columns] -= 1
    return log_p, z


def _learn(weights: np.ndarray, h: np.ndarray, error: np.ndarray, n: int, grad: np.ndarray, grad_bias: np.ndarray) -> np.ndarray:
    """Add the gradients of one softmax; returns the error of its input."""
    error /= n
    grad += h @ error.T
    grad_bias += error.sum(axis=1)
    return weights @ error


def train(net: Network, documents: list[np.ndarray], rate: float) -> int:
    """Fit the network to documents by truncated back-propagation with Adam; returns the tokens seen.

    Documents follow each other in parallel lanes; the state carries over from
    window to window and restarts with each document.
    """
    stream = np.concatenate([np.append(d, END) for d in documents]) if documents else np.zeros(0, np.int64)
    lanes = min(max(len(stream) // (WINDOW * UPDATES), 16), TRAIN_LANES, len(stream) // WINDOW)
    if not lanes:
        return 0
    target = stream[:len(stream) // lanes * lanes].reshape(lanes, -1).T
    given = np.concatenate((np.full((1, lanes), END), target[:-1]))
    mean, square = [np.zeros_like(w) for w in net.layers], [np.zeros_like(w) for w in net.layers]
    h = np.zeros((HIDDEN, lanes), np.float32)
    for t, at in enumerate(range(0, len(target), WINDOW), 1):
        x, y = given[at:at + WINDOW], target[at:at + WINDOW]
        goes_on = (x != END).astype(np.float32)
        grads = [np.zeros_like(w) for w in net.layers]
        saved = []
        for a, same in zip(net.inputs(x), goes_on):
            before = h * same
            h, *gates = net.step(before, a)
            saved.append((h, before, *gates))
        _, errors = net.outputs(np.concatenate([s[0] for s in saved], axis=1), y.ravel(), grads)
        back = np.zeros_like(h)
        changes = np.empty((len(x), 3 * HIDDEN, lanes), np.float32)
        for i in reversed(range(len(x))):
            _, before, keep, reset, new, inner = saved[i]
            back += errors[:, i * lanes:(i + 1) * lanes]
            change = changes[i]
            d_new = back * (1 - keep) * (1 - new * new)
            change[:HIDDEN] = back * (before - new) * keep * (1 - keep)
            change[HIDDEN:2 * HIDDEN] = d_new * inner * reset * (1 - reset)
            change[2 * HIDDEN:] = d_new * reset
            grads[1] += before @ change.T
            back = (back * keep + net.across @ change) * goes_on[i]
            change[2 * HIDDEN:] = d_new
        changes = changes.transpose(0, 2, 1).reshape(-1, 3 * HIDDEN)
        order = np.argsort(x.ravel(), kind="stable")
        codes, first = np.unique(x.ravel()[order], return_index=True)
        grads[0][codes] = np.add.reduceat(changes[order], first, axis=0)
        grads[2] += grads[0].sum(axis=0)
        for w, g, m, s in zip(net.layers, grads, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(s / (1 - 0.99**t)) + 1e-6)
    return target.size


def log_likelihoods(net: Network, documents: list[np.ndarray]) -> np.ndarray:
    """Natural log probability of each document's codes and its end.

    Documents are dealt to lanes, longest first; each keeps its state to its end.
    """
    sizes = np.array([len(d) + 1 for d in documents])
    total = np.zeros(len(documents))
    lanes = max(1, min(LANES, len(documents), int(sizes.sum() // sizes.max()) + 1))
    plan: list[list[int]] = [[] for _ in range(lanes)]
    heap = [(0, k) for k in range(lanes)]
    for i in np.argsort(-sizes, kind="stable").tolist():
        load, k = heap[0]
        plan[k].append(i)
        heapq.heapreplace(heap, (load + int(sizes[i]), k))
    plan.sort(key=lambda p: -int(sizes[p].sum()))
    lengths = np.array([int(sizes[p].sum()) for p in plan])
    # Row 0 stands before the first token.
    tokens = np.full((lengths[0] + 1, lanes), END, dtype=np.int16)
    for k, p in enumerate(plan):
        tokens[1:lengths[k] + 1, k] = np.concatenate([np.append(documents[i], END) for i in p])
    log_p = np.zeros((lengths[0], lanes), dtype=np.float32)
    h = np.zeros((HIDDEN, lanes), np.float32)
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
    for start in range(0, lengths[0], WINDOW):
        counts = active[start:start + WINDOW]
        given = tokens[start:start + len(counts), :counts[0]]
        states = []
        for n, a, same in zip(counts, net.inputs(given), given != END):
            h = net.step(h[:, :n] * same[:n], a[:, :n])[0]
            states.append(h)
        wanted = np.concatenate([tokens[start + i + 1, :n] for i, n in enumerate(counts)]).astype(np.int64)
        found, _ = net.outputs(np.concatenate(states, axis=1), wanted)
        for i, part in enumerate(np.split(found, np.cumsum(counts)[:-1])):
            log_p[start + i, :len(part)] = part
    for k, p in enumerate(plan):
        cuts = np.concatenate(([0], np.cumsum(sizes[p])[:-1]))
        total[p] = np.add.reduceat(log_p[:lengths[k], k].astype(np.float64), cuts)
    return total


class Codes:
    """Codes and counts of words: listed ones by rank, others by ending."""

    def __init__(self, known: np.ndarray, counts: np.ndarray, by_ending: np.ndarray, end_count: int):
        """``known`` has the most frequent words by descending count; ``by_ending`` ending, count and number of the others."""
        order = np.argsort(known)
        self.known, self.log = known[order], np.log10(counts[order] + 1)
        self.rank = np.where(order < LISTED, order, -1)
        top = by_ending[np.lexsort((by_ending[:, 0], -by_ending[:, 1]))][:ENDINGS - 1, 0]
        self.of_ending = np.full(65536, END - 1)
        self.of_ending[top] = LISTED + np.arange(len(top))
        # Every class of endings keeps a count of one for unknown words.
        mass = 1 + np.bincount(self.of_ending[by_ending[:, 0]] - LISTED, by_ending[:, 1] + by_ending[:, 2], ENDINGS)
        self.ending_log = np.log10(mass)
        listed = np.zeros(LISTED)
        listed[:len(counts)] = counts[:LISTED] + 1
        with np.errstate(divide="ignore"):
            self.word_log = np.maximum(np.log(listed), -30)
            self.class_log = np.maximum(np.log(np.concatenate((
                listed.reshape(GROUPS, MEMBERS).sum(axis=1), mass, [end_count + 1]))), -30)

    def read(self, step: words.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Code of each word, whether its count is known here, and the log10 of that count plus one."""
        code = self.of_ending[endings(step)]
        if not len(self.known):
            return code, np.zeros(len(code), dtype=bool), np.zeros(len(code))
        at = np.minimum(np.searchsorted(self.known, step.hashes), len(self.known) - 1)
        found = self.known[at] == step.hashes
        return np.where(found & (self.rank[at] >= 0), self.rank[at], code), found, np.where(found, self.log[at], 0.0)


def _train_copy(codes: Codes, weights: np.ndarray, rate: float) -> Callable:
    """Train one copy of the network on a partition; it is handed on in pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, seen, held, size = Network(weights.copy()), 0, [], 0
        for batch in batches:
            for _, _, step in words.documents(batch, lower=True):
                held += np.split(codes.read(step)[0], step.bounds[1:-1])
                size += len(step.hashes)
                if size > CHUNK:
                    seen += train(net, held, rate)
                    held, size = [], 0
        seen += train(net, held, rate)
        if seen:
            pieces = [piece.astype(np.float64).tobytes() for piece in np.array_split(net.weights() * np.float64(seen), PIECES)]
            yield pa.record_batch({"copy": [TaskContext.get().partitionId()] * PIECES, "piece": list(range(PIECES)),
                                   "seen": [seen] * PIECES, "total": pa.array(pieces, pa.binary())})
    return run


def _add_copies(group: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(piece.as_py()) for piece in group.column("total"))
    return pa.table({"copy": [group.column("copy")[0].as_py()], "piece": [group.column("piece")[0].as_py()],
                     "seen": [sum(group.column("seen").to_pylist())], "total": pa.array([total.tobytes()], pa.binary())})


def fit(learn: DataFrame, codes: Codes) -> Network:
    """Train on every document of ``learn`` once, in rounds of growing size."""
    weights = Network.fresh(codes.class_log, codes.word_log).weights()
    columns = "copy long, piece long, seen long, total binary"
    share = F.pmod(F.xxhash64("doc_id"), F.lit(16))
    for shares, rate in ROUNDS:
        copies = learn.where(share.isin(list(shares))).select("text").mapInArrow(_train_copy(codes, weights, rate), columns)
        # Few copies meet in one task, however many there are.
        for _ in range(2):
            copies = (copies.withColumn("copy", F.floor(F.col("copy") / AVERAGED)).groupBy("copy", "piece")
                      .applyInArrow(_add_copies, columns))
        sums = copies.groupBy("piece").applyInArrow(_add_copies, columns).orderBy("piece").collect()
        if sums:
            weights = np.concatenate([np.frombuffer(row.total) / row.seen for row in sums]).astype(np.float32)
    return Network(weights)


def _score(weights: np.ndarray, codes: Codes):
    """Network likelihoods and frequent words of each document; rare words go on."""
    end_log = codes.class_log[-1] / np.log(10)

    def score(batch: pa.RecordBatch):
        net = Network(weights)
        sequences: list[np.ndarray] = []
        rows: list[tuple] = []
        for start, stop, step in words.documents(batch, lower=True):
            code, found, value = codes.read(step)
            listed = code < LISTED
            # What the network replaces: counts of listed words, and the share of their class for others.
            replaced = np.where(listed, value, codes.ending_log[np.where(listed, 0, code - LISTED)])
            for i in range(stop - start):
                part = slice(step.bounds[i], step.bounds[i + 1])
                sequences.append(code[part])
                rows.append((len(code[part]) + 1, int(found[part].sum()), float(value[part].sum()),
                             float(replaced[part].sum() + end_log), words.signed(step.hashes[part][~found[part]])))
        if rows:
            n, seen, log_count, replaced, rare = zip(*rows)
            yield pa.record_batch(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(seen, pa.int64()), pa.array(log_count),
                 pa.array(log_likelihoods(net, sequences) / np.log(10) - np.array(replaced)),
                 pa.array(rare, pa.list_(pa.int64()))],
                names=["doc_id", "n_tokens", "n_known", "log_count", "log_class", "rare"])
    return words.per_batch(score)


def scores(docs: DataFrame, training: str = "true") -> DataFrame:
    """Score every whole text; learn from those that meet ``training``.

    ``training`` is a condition on ``doc_id``. Tokens are words in lower case
    (A-Z) and one end per document. Returns ``doc_id``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability under add-one counts) and ``score`` (under the recurrent model).
    A NULL or empty text is its end token. ``doc_id`` must be unique; other
    columns are ignored. Without training documents all counts are zero.

    Counts and the network's weights come from all training documents.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    learn = docs.where(training)
    counts = stored(learn.mapInArrow(_counts, "word long, ending int, n long").groupBy("word")
                    .agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "counts")
    rest = counts.where(F.col("ending") != END_ENDING)
    # At most 65,536 endings exist.
    by_ending = np.array([tuple(r) for r in counts.groupBy("ending").agg(F.sum("n"), F.count("*")).collect()],
                         dtype=np.int64).reshape(-1, 3)
    tokens, distinct = int(by_ending[:, 1].sum()), int(by_ending[:, 2].sum())
    end_count = int(by_ending[by_ending[:, 0] == END_ENDING, 1].sum())
    # The least count of a frequent word is found first, so that few words are sorted.
    least = rest.agg(F.percentile_approx("n", F.lit(max(0.0, 1 - FREQUENT / max(distinct, 1))), F.lit(10_000))).first()[0] or 0
    top = (rest.where(F.col("n") >= least).orderBy(F.desc("n"), "word").limit(FREQUENT).select("word", "n", "ending").toArrow())
    known, n, ending = (np.asarray(top[name]).astype(np.int64) for name in ("word", "n", "ending"))
    others = by_ending[by_ending[:, 0] != END_ENDING]
    place = {ending: i for i, ending in enumerate(others[:, 0].tolist())}
    at = np.array([place[e] for e in ending[:LISTED].tolist()], dtype=np.int64)
    np.subtract.at(others, (at, 1), n[:LISTED])
    np.subtract.at(others, (at, 2), 1)
    codes = Codes(known.view(np.uint64), n, others, end_count)
    net = fit(learn, codes)

    scored = stored(docs.mapInArrow(_score(net.weights(), codes),
                                    "doc_id long, n_tokens long, n_known long, log_count double, log_class double, "
                                    "rare array<long>"), "scored")
    rare = (scored.select("doc_id", F.explode("rare").alias("word")).join(rest.select("word", "n"), "word")
            .groupBy("doc_id").agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_log"), F.count("*").alias("rare_known")))
    total = (F.col("log_count") + F.coalesce("rare_log", F.lit(0.0)) + F.log10(F.lit(end_count + 1.0)))
    return scored.drop("rare").join(rare, "doc_id", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + F.lit(int(end_count > 0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (total - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"),
        (total + F.col("log_class")).alias("score"))

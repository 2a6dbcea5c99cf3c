"""Ranked search, source mixing and the conversation tree against brute force on small made-up rows."""

import collections
import hashlib
import math
import random
import re

import pytest

from tripkit.llm import lexical, mixture, prefix_tree
from tripkit.session import session_conf

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, score string, item long"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts():
    """Invented texts with ties, repeated rows and odd ones."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choice("abcdéß") for _ in range(rng.randint(1, 5))) for _ in range(150)]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(1, 120))) for _ in range(60)]
    return texts + texts[:5] + [None, "", " \n", "-- !", "x" * 4000, "Ab,aB;AB " * 900, vocabulary[0]]


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["b", "a", None, "é", ""]
    rows = [(i, t, sources[min(i % 9, 4)], "x", i) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def brute_force_ranks(rows, items, best):
    counts = {r.doc_id: collections.Counter(TERM.findall(lowered(r.text))) for r in rows}
    n_docs = sum(1 for c in counts.values() if c)
    n_words = sum(sum(c.values()) for c in counts.values())
    frequency = collections.Counter(t for c in counts.values() for t in c)
    result = []
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            length = 50 + 50 * sum(c.values()) * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * length)) for t in set(TERM.findall(lowered(text))) if c[t])
            scores.append((-score, doc))
        result += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1) if score < 0]
    return result


@pytest.mark.parametrize("best", [3, 50])
def test_search_ranks_like_brute_force(spark, docs, best, monkeypatch):
    texts = made_up_texts()
    items = [(1, texts[3]), (2, texts[4] + " " + texts[5]), (None, texts[6]), (4, None), (5, "unheard"), (6, texts[-1] * 2), (7, "AB")]
    monkeypatch.setattr(lexical, "SKETCHED", 7)
    monkeypatch.setattr(lexical, "PASS_TERMS", 60)
    found = lexical.search(docs, spark.createDataFrame(items + items[:1], "item_id long, text string"), best)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(brute_force_ranks(docs.collect(), items, best), key=str)


def test_search_is_exact_when_all_terms_share_a_coordinate(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical, "COORDINATES", 1)
    items = [(1, made_up_texts()[7])]
    found = lexical.search(docs, spark.createDataFrame(items, "item_id long, text string"), 5)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force_ranks(docs.collect(), items, 5))


def test_search_of_nothing(spark, docs):
    items = spark.createDataFrame([(1, "ab")], "item_id long, text string")
    assert lexical.search(docs.limit(0), items).count() == 0
    assert lexical.search(docs, items.limit(0)).count() == 0


def filled_targets(sizes, weights, total, most):
    """Share a total by weight, give back what is above a source's limit, and share that again."""
    targets, left = {}, dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), weights * len(sizes)))
    while left:
        share = (total - sum(targets.values())) / sum(left.values())
        full = [s for s in left if share * left[s] > most * sizes[s]] or None
        for s in full or list(left):
            targets[s] = most * sizes[s] if full else share * left[s]
            del left[s]
    return targets


@pytest.mark.parametrize("group_size", [4, 10_000])
def test_mix_meets_each_target(docs, group_size, monkeypatch):
    monkeypatch.setattr(mixture, "GROUP_SIZE", group_size)
    sizes = collections.Counter()
    for r in docs.collect():
        sizes[r.source] += len(WORD.findall(r.text or ""))
    targets = filled_targets(sizes, [3, 1, 2], 1.5 * sum(sizes.values()), 2)
    rows = mixture.mix(docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.collect())
    taken, cut = collections.Counter(), collections.Counter()
    for r in rows:
        assert r.source_size == sizes[r.source] and math.isclose(r.target, targets[r.source], abs_tol=1e-6)
        assert r.size * r.copies <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        cut[r.source] += bool(r.size and r.taken % r.size)
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert max(cut.values()) <= 1
    assert sorted(map(str, rows)) == sorted(map(str, mixture.mix(docs.repartition(5)).collect()))


def test_mix_gives_every_document_its_chance(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 3 * 5), "ab"[i % 2]) for i in range(40)],
                                 "doc_id long, text string, source string")
    share = collections.Counter()
    for seed in range(12):
        for r in mixture.mix(docs, weights=(1, 3), percent=80, seed=seed).collect():
            share[r.source, r.size] += r.taken / r.size / 12
            share[r.source, "all"] = r.target / r.source_size
    for (source, size), total in list(share.items()):
        if size != "all":
            members = sum(1 for i in range(40) if "ab"[i % 2] == source and 1 + i % 3 * 5 == size)
            assert abs(total / members - share[source, "all"]) < 0.2


def test_mix_of_nothing(docs):
    assert mixture.mix(docs.limit(0)).count() == 0
    assert [r.taken for r in mixture.mix(docs.where("text is null")).collect()] == [0]


def made_up_turns():
    """Invented chat turns with shared openings, copies, NULLs and repeated rows."""
    rng = random.Random(3)
    rows = []
    for conv in range(90):
        for turn in range(rng.randint(0, 6)):
            rows.append((conv * 7, turn, rng.choice(["user", "bot"][turn % 2:turn % 2 + 1] + [None] * (turn == 2)),
                         rng.choice(["hi", "hello é", "a" * 50, "", None]), 5, "x"))
    rows += [(1000 + c, t, "user", "the same", 5, "x") for c in range(60) for t in range(3)]
    rows += [(2000, t, "user", "long" + str(t), 5, "x") for t in range(400)]
    return rows + rows[:3] + [(3, None, "user", "first", 5, "x"), (3, 0, "bot", "then", 5, "x"), (None, 1, "user", "lost", 5, "x")]


def brute_force_tree(rows, ids):
    turns = collections.defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    members = collections.defaultdict(list)
    for conv in set(turns) | set(ids):
        path = tuple(t[1:] for t in sorted(turns[conv]))
        for depth in range(len(path) + 1):
            members[path[:depth]].append((conv, depth == len(path)))
    children = collections.defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, result = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[c] for c in below) or 1
        saved[path] = sum(saved[c] for c in below) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        ends = ",".join(str(c) for c, last in sorted(members[path]) if last)
        result.append((min(members[path])[0], len(path), min(members[path[:-1]])[0] if path else None, len(members[path]),
                       len(below), leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(result, key=str)


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_tree_matches_brute_force(spark, coalesce):
    rows, ids = made_up_turns(), range(0, 640, 7)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth long, key string").repartition(5)
    with session_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": coalesce, "spark.sql.shuffle.partitions": "13"}):
        found = prefix_tree.prefix_tree(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
        assert sorted(map(tuple, found.collect()), key=str) == brute_force_tree(rows, ids)


def test_tree_of_turnless_and_of_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree.prefix_tree(turns).count() == 0
    ids = spark.createDataFrame([(10,), (9,)], "conv_id long")
    assert list(map(tuple, prefix_tree.prefix_tree(turns, ids).collect())) == brute_force_tree([], [9, 10])

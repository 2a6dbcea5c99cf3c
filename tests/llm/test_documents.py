"""Document operators against brute force, on small made-up rows with odd cases."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripkit.llm import bpe, minhash, packing, preferences, quality_rules, recurrent, repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, n_words string, band long"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts():
    """Random texts, copies, near copies and odd rows, all invented."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(60, 200))) for _ in range(25)]
    for base in texts[:8]:
        words = base.split()
        for _ in range(4):
            near = list(words)
            near[rng.randrange(len(near))] = "changed"
            texts.append(" ".join(near))
        texts += [base, base.upper(), " ".join(words[:45]) + "\n" + texts[20]]
    return texts + [None, "", "  \n\t ", "one", "one", "two words", "x" * 3000, "a b " * 300, "long " * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns share names with columns that the operators make.
    return spark.createDataFrame([(i, t, "en", "x", i) for i, t in enumerate(made_up_texts())], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_brute_force(docs, none):
    sets = {}
    for r in docs.collect():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets[r.doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(docs).collect()}
    assert got == {d: (len(s), find(d), find(d) == d) for d, s in sets.items()}
    assert minhash.near_duplicates(none).count() == 0


def test_short_near_duplicates_are_all_found(spark):
    # Made-up texts of ten words, each followed by itself with one more word: 6 of 7 shingles are shared.
    rows = []
    for i in range(0, 2000, 2):
        text = " ".join(f"w{i}x{k}" for k in range(10))
        rows += [(i, text), (i + 1, text + " more")]
    got = {r.doc_id: r.component_id for r in minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i - i % 2 for i in range(2000)}


@pytest.mark.parametrize("size", [5, 35])
def test_repeated_passages_match_brute_force(docs, none, size):
    words = {r.doc_id: WORD.findall(r.text or "") for r in docs.collect()}
    seen = collections.Counter(tuple(w[i:i + size]) for w in words.values() for i in range(len(w) - size + 1))
    expected = {}
    for d, w in words.items():
        gone = {i + k for i in range(len(w) - size + 1) if seen[tuple(w[i:i + size])] > 1 for k in range(size)}
        expected[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.without_repeats(docs, size).collect()}
    assert got == expected
    assert repeats.without_repeats(none).count() == 0


def test_tokens_equal_the_library_and_decode_back(docs, none):
    from tokenizers import Tokenizer
    odd = ["it's we'll I'M", "ΑΣ ΣΑΣ", "é ñ", "<|endoftext|>a b", "a\x1cb \x1f", "　x\x85z", "１２ ²³ Ⅳ 12", " lead  two \r\n\r\n x ",
           "ab" * 700 + "c", *(t or "" for t in made_up_texts())]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        library = Tokenizer.from_file(tokenizer(name))
        library.no_truncation()
        library.no_padding()
        expected = [e.ids for e in library.encode_batch(odd, add_special_tokens=False)]
        assert [np.frombuffer(t, "<u4").tolist() for t in bpe.Encoder(tokenizer(name)).encode(odd)] == expected
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = {r.doc_id: r.decoded_sha256 for r in bpe.round_trip(docs, tokenizer("byte_bpe_50k.json")).collect()}
    assert got == {d: hashlib.sha256(t.encode()).hexdigest() for d, t in texts.items()}
    assert bpe.encode_texts(none, tokenizer("byte_bpe_50k.json")).count() == 0


def test_packing_keeps_every_token_without_padding(docs, none):
    path = tokenizer("word_bpe_49k.json")
    tokens = {r.doc_id: bytes(r.tokens) + b"\2\0\0\0" for r in bpe.encode_texts(docs, path).collect()}
    rows = packing.pack(docs, path, 2, capacity=512).collect()
    documents, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        documents[r.doc_id].append((r.start, bytes(r.tokens)))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {d: b"".join(t for _, t in sorted(p)) for d, p in documents.items()} == tokens
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at == 512 or at & (at - 1) == 0
    assert packing.pack(none, path, 2).count() == 0


def test_remainders_that_fill_no_sequence_do_not_pile_up():
    # Made-up documents of just over half a sequence: no two fit together.
    packer = packing._Packer(100, 0)
    for doc in range(500):
        packer.add(doc, bytes([doc % 251]) * 4 * (51 + doc % 40))
        if packer.held >= 2000:
            packer.cut(500)
            assert packer.held <= 500
    packer.cut()
    used, got = collections.Counter(), collections.defaultdict(int)
    for doc, start, length, tokens, total, sequence, offset in sorted(packer.rows):
        assert start == got[doc] and offset + length <= 100 and len(tokens) == 4 * length and total == 51 + doc % 40
        got[doc] += length
        used[sequence] += length
    assert got == {doc: 51 + doc % 40 for doc in range(500)}
    assert all(n == 100 or n & (n - 1) == 0 for n in used.values()) and sum(n < 100 for n in used.values()) < 8


def test_closest_fill_is_optimal():
    rng = random.Random(9)
    for _ in range(200):
        items = [rng.randint(1, 30) for _ in range(rng.randint(1, 9))]
        room, counts = rng.randint(1, 80), collections.Counter(items)
        chosen = packing.closest_fill(counts, sorted(counts, reverse=True), room)
        sums = {0}
        for n in items:
            sums |= {s + n for s in sums if s + n <= room}
        assert sum(n * k for n, k in chosen.items()) == max(sums)
        assert all(k <= counts[n] for n, k in chosen.items())


def test_rule_measures_match_brute_force_and_labels_move_cutoffs(spark, docs, none):
    got = {r.doc_id: r for r in quality_rules.measures(docs).collect()}
    for r in docs.collect():
        text, w = r.text or "", WORD.findall(r.text or "")
        seen = collections.Counter(zip(w, w[1:], w[2:]))
        covered = {i + k for i in range(len(w) - 2) if seen[tuple(w[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        m = got[r.doc_id]
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.verdicts(none, labels).count() == 0
    assert all(r.kept != r.base_failed for r in quality_rules.verdicts(docs, labels).collect())


def test_every_language_gets_the_cutoffs_its_labels_prove(spark):
    # Made-up texts in 70 languages; one has many more labels than the others.
    from math import comb
    rng = random.Random(8)
    rows = []
    for i in range(700):
        lang = "big" if i < 240 else f"l{i % 69}"
        text = " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 9))) for _ in range(60))
        rows.append((i, text + "#" * rng.randint(0, 40) + "\n same\n same" * rng.randint(0, 1), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = {i: int(i % 5 > 0) for i, *_ in rows if i % 7}
    share, error = 0.9, 0.3
    measured = {r.doc_id: r for r in quality_rules.measures(docs).collect()}
    assert not any(r.base_failed for r in measured.values())

    def values(r):
        return (r.n_symbols * 10000 // r.word_chars, r.n_dup_lines * 10000 // r.n_lines,
                r.n_repeat_words * 10000 // r.n_words, min(r.word_chars * 100 // r.n_words, 10000))
    good = collections.defaultdict(list)
    for i, _, lang in rows:
        if labels.get(i):
            good[lang].append(values(measured[i]))
    limits, p = {}, share / 4
    for lang, found in good.items():
        n, total, most = len(found), 0.0, -1
        for k in range(n + 1):
            total += comb(n, k) * p**k * (1 - p)**(n - k)
            if total > error / (4 * len(good)):
                break
            most = k
        # The lowest cutoff that rejects at most as many good documents as proven.
        limits[lang] = [min(c for c in {10000, *(v[rule] for v in found), *(v[rule] - 1 for v in found)}
                            if sum(v[rule] > c for v in found) <= max(most, 0) and (c == 10000 or most >= 0)) for rule in range(4)]
    verdicts = {r.doc_id: r.kept for r in quality_rules.verdicts(
        docs, spark.createDataFrame(list(labels.items()), "doc_id long, quality int"), share, error).collect()}
    assert len(good) == 70 and 0 < sum(not k for k in verdicts.values()) < 500
    for i, _, lang in rows:
        assert verdicts[i] == all(v <= c for v, c in zip(values(measured[i]), limits[lang])), i


def test_allowed_rejections_are_exact(spark):
    from math import exp, lgamma, log
    for n in (1, 500, 3000, 40_000):
        total, most = 0.0, -1
        for k in range(n + 1):
            total += exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(0.01) + (n - k) * log(0.99))
            if total > 0.001:
                break
            most = k
        assert spark.range(n, n + 1).select(quality_rules.allowed_rejections(F.col("id"), 0.01, F.lit(0.001))).first()[0] == most


def test_quality_scores_separate_held_out_texts(spark, none):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows = [(i, " ".join(word() + ("$$$" if i % 2 else "") for _ in range(40))) for i in range(300)] + [(300, None), (301, "")]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(300)] + [(7, None)], "doc_id long, quality int")
    got = preferences.quality_scores(spark.createDataFrame(rows, "doc_id long, text string"), labels, "doc_id < 150").collect()
    assert len(got) == 302 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in got)
    assert all(r.predicted == 1 - r.doc_id % 2 for r in got if r.doc_id < 300)
    assert preferences.quality_scores(none, labels).count() == 0


def test_every_labelled_text_is_learned_from(spark):
    # Made-up measures: a single bad document among many good ones still meets each of them.
    rows = [(i, [float(i == 77)] * preferences.MEASURES, i != 77) for i in range(25_000)]
    known = spark.createDataFrame(rows, "doc_id long, measures array<float>, good boolean")
    pairs = preferences._pairs(known)
    assert pairs.count() == 24_999 and pairs.where("better[0] = 0 and worse[0] = 1").count() == 24_999
    # More than 20,000 labels, of which one has a measure that no other has.
    model = preferences.fit(known)
    assert np.isclose(model.mean[0], 1 / 25_000) and model.weights[0] < 0
    assert model.score(np.array([[1.0] * preferences.MEASURES, [0.0] * preferences.MEASURES])).round().tolist() == [0, 1]


def test_language_model_is_a_distribution_and_beats_counts(spark, docs, none):
    # Two made-up languages: after a few words the model knows which one it reads.
    rng = random.Random(6)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(3))
    texts = spark.createDataFrame([(i, " ".join(word("abcd" if i % 2 else "wxyz") for _ in range(80))) for i in range(300)],
                                  "doc_id long, text string")
    held_out = [r for r in recurrent.scores(texts, "doc_id % 5 <> 0").collect() if r.doc_id % 5 == 0]
    assert all(r.score > r.base_score for r in held_out)
    rows = {r.doc_id: r for r in recurrent.scores(docs, "doc_id % 5 <> 0").collect()}
    tokens = {r.doc_id: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")) + [None] for r in docs.collect()}
    counts = collections.Counter(t for i, found in tokens.items() if i % 5 for t in found)
    total = sum(counts.values())
    for i, found in tokens.items():
        r = rows[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(found), sum(counts[t] > 0 for t in found), total)
        assert np.isclose(r.base_score, sum(np.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in found))
        assert r.score < 0
    # Every token has its probability, and documents don't disturb each other.
    net = recurrent.Network.fresh(np.zeros(recurrent.CLASSES), np.zeros(recurrent.LISTED))
    for layer in net.layers:
        layer += np.random.default_rng(1).normal(size=layer.shape).astype(np.float32) / 4
    every = np.arange(recurrent.END + 1)
    h = np.tile(np.linspace(-1, 1, recurrent.HIDDEN, dtype=np.float32)[:, None], len(every))
    assert np.isclose(np.exp(net.outputs(h, every)[0]).sum(), 1, atol=1e-4)
    sequences = [np.array([1, 2, 3000 % recurrent.END] * 30), np.array([], dtype=int), np.array([5])]
    together = recurrent.log_likelihoods(net, sequences)
    alone = [recurrent.log_likelihoods(net, [s])[0] for s in sequences]
    assert np.allclose(together, alone, atol=1e-3)
    assert recurrent.scores(none).count() == 0

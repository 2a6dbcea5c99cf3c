"""Byte-pair encoding and decoding with published vocabulary files.

Texts are cut into chunks that no token crosses. A chunk seen before comes from
a bounded cache; new ones are merged many at a time. Short words of one length
form a matrix of parts with the ranks of their adjacent pairs beside it: each
pass finds every row's lowest rank, deletes that boundary and looks up the two
ranks next to it.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm import words

NO_RANK = np.iinfo(np.int64).max
SHORT = 256
CACHED = 400_000
STEP_CHARS = 1_000_000
PUNCTUATION = frozenset(".,;:!?")

# White space as Unicode defines it; Python's own classes also take U+001C to U+001F.
SPACE = "\t-\r \x85\xa0  -     　"
_EXTRA = regex.compile("[\x1c-\x1f]")
_SPACED = regex.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
_SPACED_PLAIN = re.compile(r" ?\S+|\s+(?!\S)|\s+")
_LOOSE_SPACE = re.compile(r"\s\s|\s\Z")
_BARE = regex.compile(f"[^{SPACE}]+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class _Cache(dict):
    """Tokens by chunk. A new chunk gets an empty holder, filled once the step is merged."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, chunk: str) -> bytearray:
        self.new.append(chunk)
        holder = self[chunk] = bytearray()
        return holder


class Encoder:
    """Tokenizer read from a ``tokenizers`` JSON file with a byte-level BPE model."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        characters = byte_characters()
        suffix = spec["model"]["end_of_word_suffix"] or ""
        self.first = np.array([vocab[c] for c in characters])
        self.last = np.array([vocab[c + suffix] for c in characters])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.size = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs])
        self.merged = np.array([vocab[a.removesuffix(suffix) + b] if suffix else vocab[a + b] for a, b in pairs])
        self.rank_order = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_order]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")
        self.folds = bool(spec["normalizer"])
        split = spec["pre_tokenizer"]
        own = [p["pattern"]["Regex"] for p in split.get("pretokenizers", []) if p["type"] == "Split"]
        # The usual pattern of byte-level vocabularies keeps one leading space with each word.
        usual = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        pattern = own[0] if own else usual
        self.pieces = regex.compile(pattern.replace(r"[^\s", f"[^{SPACE}").replace(r"\S", f"[^{SPACE}]")
                                    .replace(r"\s", f"[{SPACE}]"))
        code = {c: b for b, c in enumerate(characters)}
        self.bytes_of: dict[int, bytes] = {
            i: bytes(code[c] for c in t.removesuffix(suffix)) if i not in self.special.values() else t.encode()
            for t, i in [*vocab.items(), *self.special.items()]}
        self.cache = _Cache()

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of adjacent parts, or NO_RANK."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.rank_order[at], NO_RANK)

    def merge_rows(self, parts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge words of one length, given as rows; yields row numbers with their tokens."""
        rows = np.arange(len(parts))
        ranks = self.ranks(parts[:, :-1], parts[:, 1:])
        while len(rows):
            width = parts.shape[1]
            if width == 1:
                yield rows, parts
                return
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(rows)), at]
            going = least != NO_RANK
            if not going.all():
                yield rows[~going], parts[~going]
                rows, parts, ranks, at, least = rows[going], parts[going], ranks[going], at[going], least[going]
            each = np.arange(len(rows))
            parts[each, at] = self.merged[least]
            keep = np.ones(parts.shape, dtype=bool)
            keep[each, at + 1] = False
            parts = parts[keep].reshape(len(rows), width - 1)
            keep = np.ones(ranks.shape, dtype=bool)
            keep[each, at] = False
            ranks = ranks[keep].reshape(len(rows), width - 2)
            for side, has in ((at - 1, at > 0), (at, at < width - 2)):
                row, column = each[has], side[has]
                ranks[row, column] = self.ranks(parts[row, column], parts[row, column + 1])

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same for one very long word, with a heap instead of repeated scans."""
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        known = self.ranks(np.array(parts[:-1]), np.array(parts[1:])).tolist()
        heap = [(r, i, parts[i], parts[i + 1]) for i, r in enumerate(known) if r != NO_RANK]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if j < 0 or parts[i] != left or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0:
                    rank = int(self.ranks(np.array([parts[a]]), np.array([parts[b]]))[0])
                    if rank != NO_RANK:
                        heapq.heappush(heap, (rank, a, parts[a], parts[b]))
        return [p for p in parts if p >= 0]

    def _pieces(self, chunk: str) -> list[str]:
        """Parts of a chunk that merge separately; plain words skip the pattern."""
        word = chunk[1:] if chunk[0] == " " else chunk
        if word.isalpha():
            return [chunk]
        if word[-1:] in PUNCTUATION and word[:-1].isalpha():
            return [chunk[:-1], chunk[-1]]
        return self.pieces.findall(chunk)

    def _learn(self) -> None:
        """Encode the chunks that are new in the cache."""
        split = [self._pieces(c) for c in self.cache.new]
        by_length: dict[int, list[bytes]] = {}
        found: dict[str, bytes] = dict.fromkeys(p for pieces in split for p in pieces)
        for piece in found:
            raw = piece.encode()
            by_length.setdefault(len(raw), []).append(raw)
        tokens_of: dict[bytes, bytes] = {}
        for length, group in by_length.items():
            raw = np.frombuffer(b"".join(group), dtype=np.uint8).reshape(-1, length)
            parts = self.first[raw]
            parts[:, -1] = self.last[raw[:, -1]]
            if length > SHORT:
                for piece, row in zip(group, parts.tolist()):
                    tokens_of[piece] = np.array(self.merge_long(row), dtype="<u4").tobytes()
                continue
            for rows, tokens in self.merge_rows(parts):
                flat, step = tokens.astype("<u4").tobytes(), 4 * tokens.shape[1]
                for at, row in enumerate(rows.tolist()):
                    tokens_of[group[row]] = flat[at * step:(at + 1) * step]
        for piece in found:
            found[piece] = tokens_of[piece.encode()]
        for chunk, pieces in zip(self.cache.new, split):
            tokens = found[pieces[0]] if len(pieces) == 1 else b"".join([found[p] for p in pieces])
            self.cache[chunk][:] = tokens
            self.cache[chunk] = tokens
        self.cache.new = []

    def _chunks(self, text: str) -> list[str]:
        plain = not _EXTRA.search(text)
        if self.folds:
            if not text.isascii():
                text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
            text = text.lower()
            return text.split() if plain else _BARE.findall(text)
        if not plain or "\0" in text:
            return _SPACED.findall(text)
        if _LOOSE_SPACE.search(text):
            return _SPACED_PLAIN.findall(text)
        # Every blank leads a word: cut before each.
        return [c for c in text.replace(" ", "\0 ").split("\0") if c]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        at = 0
        while at < len(texts):
            end, size = at, 0
            while end < len(texts) and (end == at or size < STEP_CHARS):
                size += len(texts[end])
                end += 1
            if len(self.cache) > CACHED:
                self.cache.clear()
            cut = []
            for text in texts[at:end]:
                parts, start = [], 0
                for match in self.special_pattern.finditer(text) if "<|" in text else ():
                    parts += [self._chunks(text[start:match.start()]), self.special[match.group()]]
                    start = match.end()
                cut.append([*parts, self._chunks(text[start:] if start else text)])
            known = self.cache.__getitem__
            found = [[list(map(known, p)) if isinstance(p, list) else [p.to_bytes(4, "little")] for p in parts]
                     for parts in cut]
            self._learn()
            out += [b"".join([b"".join(p) for p in parts]) for parts in found]
            at = end
        return out

    def decode(self, tokens: bytes) -> str:
        """Text of token ids given as ``encode`` returns them."""
        ids = np.frombuffer(tokens, dtype="<u4").tolist()
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per process and file, so that tasks share its cache."""
    return Encoder(path)


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """Token ids of every whole text with the vocabulary file at ``path``.

    Returns ``doc_id`` and ``tokens`` (ids as little-endian unsigned 32-bit
    integers). The strings of special tokens become those tokens. A NULL or
    empty text has no tokens. Rows are independent: repeated ids stay repeated,
    NULL ids stay NULL, other columns are ignored.
    """
    def run(batch: pa.RecordBatch):
        texts = batch.column(1)
        for at in range(0, len(texts), 500):
            part = ["" if t is None else t for t in texts.slice(at, 500).to_pylist()]
            yield pa.record_batch([batch.column(0).slice(at, 500),
                                   pa.array(encoder(path).encode(part), pa.binary())], names=["doc_id", "tokens"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(words.per_batch(run), "doc_id long, tokens binary")


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Encode every whole text, decode the tokens again and digest both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded text in
    UTF-8), digests in lower-case hex. Odd rows behave as in ``encode_texts``.
    """
    def run(batch: pa.RecordBatch):
        coder = encoder(path)
        texts = batch.column(1)
        for at in range(0, len(texts), 500):
            tokens = coder.encode(["" if t is None else t for t in texts.slice(at, 500).to_pylist()])
            yield pa.record_batch(
                [batch.column(0).slice(at, 500), pa.array([len(t) // 4 for t in tokens], pa.int64()),
                 pa.array([hashlib.sha256(t).hexdigest() for t in tokens]),
                 pa.array([hashlib.sha256(coder.decode(t).encode()).hexdigest() for t in tokens])],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        words.per_batch(run), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

"""Packing of tokenised documents into fixed-length training sequences.

Documents longer than a sequence give whole sequences first; what remains of
each is packed by minimum bin slack. Starting from the largest remainder, a
subset-sum over the remaining lengths, kept as the bits of one integer, finds
the multiset that fills the sequence closest to capacity.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm.bpe import encoder

# Tokens a task holds before it packs them: four bytes each.
HELD_TOKENS = 2_000_000

PIECES = ("doc_id long, start long, length long, tokens binary, doc_tokens long, "
          "sequence_id long, offset long")


def closest_fill(counts: dict[int, int], lengths: list[int], room: int) -> dict[int, int]:
    """Numbers of each length whose sum is the largest one within ``room``.

    ``counts`` says how many of each length there are, ``lengths`` in which
    order to try them.
    """
    reach, within, steps = 1, (1 << (room + 1)) - 1, []
    for length in lengths:
        left, size = min(counts[length], room // length), 1
        while left:
            take = min(size, left)
            steps.append((length, take, reach))
            reach |= (reach << (length * take)) & within
            left, size = left - take, 2 * size
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return chosen


class _Packer:
    """Sequences of one task. An item is (doc_id, start, tokens, doc_tokens)."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.sequence = capacity, first_id
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.held = 0
        self.rows: list[tuple] = []

    def _emit(self, items: list[tuple]) -> None:
        offset = 0
        for doc, start, tokens, total in items:
            length = len(tokens) // 4
            self.rows.append((doc, start, length, tokens, total, self.sequence, offset))
            offset += length
        self.sequence += 1

    def add(self, doc: int | None, tokens: bytes) -> None:
        total, step = len(tokens) // 4, 4 * self.capacity
        whole = len(tokens) - len(tokens) % step
        for at in range(0, whole, step):
            self._emit([(doc, at // 4, tokens[at:at + step], total)])
        if rest := (len(tokens) - whole) // 4:
            self.waiting[rest].append((doc, whole // 4, tokens[whole:], total))
            self.held += rest

    def fill(self) -> None:
        """Pack what waits as long as sequences come out full."""
        counts = {length: len(items) for length, items in self.waiting.items()}
        lengths = sorted(counts, reverse=True)
        missed: set[int] = set()
        while largest := next((n for n in lengths if counts[n] and n not in missed), 0):
            counts[largest] -= 1
            room = self.capacity - largest
            chosen = closest_fill(counts, [n for n in lengths if counts[n] and n <= room], room)
            if sum(n * k for n, k in chosen.items()) < room:
                counts[largest] += 1
                missed.add(largest)
                continue
            items = [self.waiting[largest].pop()]
            for length, times in chosen.items():
                counts[length] -= times
                items += [self.waiting[length].pop() for _ in range(times)]
            self._emit(items)
            self.held -= self.capacity
            if not counts[largest] or len(lengths) > 2 * sum(1 for n in lengths if counts[n]):
                lengths = [n for n in lengths if counts[n]]

    def cut(self, keep: int = 0) -> None:
        """Pack what waits, down to ``keep`` tokens, by cutting documents where none fits.

        If nothing is kept, the tail goes into powers of two; otherwise ``keep``
        is at least a sequence, and all sequences are full.
        """
        self.fill()
        if self.held <= keep:
            return
        rest = [item for length in sorted(self.waiting, reverse=True) for item in self.waiting[length]]
        items: list[tuple] = []
        room = goal = self._size(self.held)
        while rest and (items or self.held > keep):
            doc, start, tokens, total = rest.pop()
            taken = min(room, len(tokens) // 4)
            items.append((doc, start, tokens[:4 * taken], total))
            if 4 * taken < len(tokens):
                rest.append((doc, start + taken, tokens[4 * taken:], total))
            room -= taken
            if not room:
                self._emit(items)
                self.held -= goal
                items, room = [], self._size(self.held)
                goal = room
        self.waiting.clear()
        for item in rest:
            self.waiting[len(item[2]) // 4].append(item)

    def _size(self, left: int) -> int:
        """The next sequence's length: full, or the largest power of two that can be filled."""
        return self.capacity if left >= self.capacity else 1 << max(left, 1).bit_length() - 1

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 7
        self.rows = []
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def pack(docs: DataFrame, path: str, end_token: int, capacity: int = 4096) -> DataFrame:
    """Tokenise whole documents and pack them into sequences of ``capacity`` tokens.

    Each document is its tokens under the vocabulary file at ``path``, then
    ``end_token``; a NULL or empty text is that one token. Returns one row per
    piece: ``doc_id``, ``start`` (tokens of the document before it), ``length``,
    ``tokens`` (little-endian unsigned 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Every sequence is full,
    except that each task's last tokens form sequences whose lengths are powers
    of two, so none needs padding.

    Tasks pack their own input in bounded portions, so nothing is shuffled and
    a rerun of a task gives the same pieces. Rows are independent: repeated or
    NULL ids are documents of their own; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, end = encoder(path), end_token.to_bytes(4, "little")
        packer = _Packer(capacity, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                ids, texts = (batch.column(i).slice(at, 200).to_pylist() for i in (0, 1))
                for doc, tokens in zip(ids, coder.encode([t or "" for t in texts])):
                    packer.add(doc, tokens + end)
                if packer.held >= HELD_TOKENS:
                    packer.fill()
                    # Remainders that fill no sequence must not pile up.
                    if packer.held >= HELD_TOKENS // 2:
                        packer.cut(max(capacity, HELD_TOKENS // 4))
                if packer.rows:
                    yield packer.take()
        packer.cut()
        yield packer.take()
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)

"""Packing tokenized documents into training sequences of several context sizes.

A document's token ids are followed by one end id.  Whole windows of the longest context size are cut off first; what
is left is routed to the tier of the smallest context size that holds it.  The longest tier is packed first, and gaps in
its windows are filled from the shorter tiers, largest fitting piece first; the last tokens of a gap come from cutting
one more piece.  Sequences are then dealt to step groups so that groups of equal token count also carry about the same
attention cost.

All work is local to the partition that holds the documents: nothing is shuffled, and memory is bounded by the pool of
documents being packed.  Each task ends with at most one partly filled sequence.
"""

from __future__ import annotations

import json
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import slices

#: How byte-level BPE splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
    "context int, step_group long"
)


class ByteBpe:
    """Token ids of a byte-level BPE ``tokenizer.json``; the strings of special tokens get those tokens' ids.

    The vocabulary runs in the faster of two installed engines.  Texts with white-space runs too long for its pattern
    matcher go to the other, which gives the same ids.
    """

    def __init__(self, tokenizer_path: str):
        import tiktoken

        self.path, self.slow = tokenizer_path, None
        with open(tokenizer_path, encoding="utf-8") as f:
            spec = json.load(f)
        # The file writes each byte as one printable character: itself where printable, else the next one from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(to_byte.get, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            if self.slow is None:
                from tokenizers import Tokenizer

                self.slow = Tokenizer.from_file(self.path)
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)


class _Packer:
    """Packs one partition's documents; ``rows`` holds finished pieces."""

    def __init__(self, contexts: tuple[int, ...], step_tokens: int, first_id: int):
        self.contexts, self.step_tokens = sorted(contexts), step_tokens
        self.sequence, self.step = first_id, first_id
        self.pool: list[tuple[int, int]] = []  # (length, number in pieces), by length
        self.pieces: dict[int, tuple] = {}
        self.added = 0
        self.done: list[tuple[int, list[tuple]]] = []
        self.rows: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        top, n = self.contexts[-1], len(ids)
        whole = n - n % top
        for at in range(0, whole, top):
            self.done.append((top, [(doc_id, at, ids[at : at + top], n)]))
        if whole < n:
            self._keep((doc_id, whole, ids[whole:], n))

    def _keep(self, piece: tuple) -> None:
        self.added += 1
        self.pieces[self.added] = piece
        insort(self.pool, (len(piece[2]), self.added))

    def _take(self, at: int) -> tuple:
        return self.pieces.pop(self.pool.pop(at)[1])

    def pack(self, last: bool = False) -> None:
        """Fill windows from the pool; without ``last``, keep what can't fill one of the longest context size."""
        held = sum(length for length, _ in self.pool)
        for tier, context in reversed(list(enumerate(self.contexts))):
            floor = self.contexts[tier - 1] if tier else 0
            # A tier's own pieces open its windows; shorter tiers fill the gaps.
            while self.pool and floor < self.pool[-1][0] <= context <= held:
                window, gap = [self._take(-1)], context
                gap -= len(window[0][2])
                while gap:
                    fit = bisect_right(self.pool, (gap, self.added)) - 1
                    if fit >= 0:
                        window.append(self._take(fit))
                    else:
                        doc_id, start, ids, n = self._take(0)
                        window.append((doc_id, start, ids[:gap], n))
                        self._keep((doc_id, start + gap, ids[gap:], n))
                    gap -= len(window[-1][2])
                held -= context
                self.done.append((context, window))
        if last and self.pool:
            self.done.append((self.contexts[-1], [self._take(-1) for _ in range(len(self.pool))]))
        self._deal()

    def _deal(self) -> None:
        """Number the finished sequences and deal those of each context size to step groups."""
        for context in self.contexts:
            windows = [w for c, w in self.done if c == context]
            windows.sort(key=lambda w: -sum(len(p[2]) ** 2 for p in w))
            groups = -(-len(windows) * context // self.step_tokens)
            for i, window in enumerate(windows):
                turn, place = divmod(i, groups)
                step, offset = self.step + (groups - 1 - place if turn % 2 else place), 0
                for doc_id, start, ids, n in window:
                    self.rows.append((doc_id, start, len(ids), ids.tobytes(), n, self.sequence, offset, context, step))
                    offset += len(ids)
                self.sequence += 1
            self.step += groups
        self.done = []

    def flush(self) -> pa.RecordBatch:
        names = [x.split()[0] for x in SCHEMA.split(", ")]
        kinds = [
            pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()
        ]
        columns = zip(*self.rows) if self.rows else [[]] * len(names)
        out = pa.record_batch([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)
        self.rows = []
        return out


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    contexts: tuple[int, ...] = (128, 256, 512, 1024),
    end_id: int = 0,
    step_tokens: int = 1 << 16,
    pool_tokens: int = 1 << 20,
) -> DataFrame:
    """Pack ``docs`` (``doc_id, text``) into sequences whose lengths are the given context sizes.

    Returns one row per piece: ``doc_id, start`` (the document's ids before the piece), ``length, ids`` (little-endian
    unsigned 32-bit), ``doc_tokens`` (with the end id), ``sequence_id, offset`` (gapless from 0), ``context`` (the
    sequence's size) and ``step_group``.  Every id of every document lies in exactly one piece.  Only the last sequence
    of a task may be shorter than its context size.

    Null and empty texts are documents of one end id.  Repeated rows are packed once each.  Null ids are kept.  An empty
    table gives no rows.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, end = ByteBpe(tokenizer_path), np.array([end_id], np.uint32)
        packer, held = _Packer(contexts, step_tokens, TaskContext.get().partitionId() << 40), 0
        for batch in slices(batches, "text"):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.concatenate([encoding.encode(text), end]) if text else end
                packer.add(doc_id, ids.astype("<u4", copy=False))
                held += len(ids)
            if held >= pool_tokens:
                packer.pack()
                yield packer.flush()
                held = 0
        packer.pack(last=True)
        yield packer.flush()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)

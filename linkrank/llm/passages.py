"""Removing passages that earlier documents hold already, found with suffix automata.

1. Of every window of ``n`` words, the five-word run with the least hash is its anchor.  A window that two documents
   share has the same anchor in both, so only windows with a shared anchor need a closer look.
2. Anchors that appear first in the same document form a group.  Stretches of windows with such anchors are sent to the
   shard of their group.
3. A shard keeps a suffix automaton of the words that its earlier documents brought.  Each document streams through it;
   where the longest match (the matching statistic) reaches ``n`` words, those words are repeated.  Only stretches that
   are new to the automaton are added, so a passage in a million documents takes the room of one.
4. The repeated words are removed from the documents.

Windows whose anchor very many documents share go one by one, each to its own shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.llm.words import ngram_hashes, slices, span_hashes, text_bytes, word_spans

ANCHOR = 5
#: Windows whose anchor is in more documents than this are looked at one by one.
MAX_GROUP = 5_000


class SuffixAutomaton:
    """All substrings of the sequences added so far."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, after: dict[int, int], link: int) -> int:
        self.next.append(after)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            last = self._extend(last, word)

    def _extend(self, last: int, word: int) -> int:
        after, link, length = self.next, self.link, self.length
        known = after[last].get(word)
        if known is not None and length[known] == length[last] + 1:
            return known
        new = None if known is not None else self._state(length[last] + 1, {}, 0)
        p = last
        while p >= 0 and word not in after[p]:
            after[p][word] = new
            p = link[p]
        if p < 0:
            return new
        q = after[p][word]
        if length[q] > length[p] + 1:
            copy = self._state(length[p] + 1, dict(after[q]), link[q])
            link[q] = copy
            while p >= 0 and after[p].get(word) == q:
                after[p][word] = copy
                p = link[p]
            q = copy
        if new is None:
            return q
        link[new] = q
        return new

    def matches(self, words: list[int]) -> list[int]:
        """For each place, how many words that end there are the longest known substring."""
        after, link, length = self.next, self.link, self.length
        state, size, out = 0, 0, []
        for word in words:
            while (to := after[state].get(word)) is None and state:
                state = link[state]
                size = length[state]
            if to is not None:
                state, size = to, size + 1
            out.append(size)
        return out


def _runs(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last values of the runs of consecutive numbers in ``at``."""
    cuts = np.flatnonzero(np.diff(at) > 1)
    return at[np.append(0, cuts + 1)], at[np.append(cuts, len(at) - 1)]


def _windows(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with their row numbers; anchor and first word of every window."""
    buf, offsets = text_bytes(texts)
    starts, ends, row = word_spans(buf, offsets)
    words = span_hashes(buf, starts, ends)
    anchors = ngram_hashes(words, ANCHOR)
    span = n - ANCHOR + 1
    if len(words) < n:
        return words, row, np.zeros(0, np.int64), np.zeros(0, int)
    least = np.lib.stride_tricks.sliding_window_view(anchors, span).min(axis=1)
    first = np.flatnonzero(row[n - 1 :] == row[: len(words) - n + 1])
    return words, row, least[first].view(np.int64), first


def _anchors(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, row, anchor, first = _windows(batch.column("text"), n)
            order = np.lexsort((anchor, row[first]))
            owner, anchor = row[first][order], anchor[order]
            new = np.append(True, (owner[1:] != owner[:-1]) | (anchor[1:] != anchor[:-1]))[: len(owner)]
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(owner[new])), pa.array(anchor[new])], ["doc_id", "anchor"]
            )

    return run


STRETCH = "grp long, doc_id long, version long, start int, words binary"


def _stretches(n: int):
    """Stretches of windows whose anchors belong to one group; windows with very common anchors one by one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, row, anchor, first = _windows(batch.column("text"), n)
            begin = np.searchsorted(row, np.arange(batch.num_rows))
            bounds = np.searchsorted(row[first], np.arange(batch.num_rows + 1))
            out: list[tuple] = []
            lists, ids, versions = batch.column("shared"), batch.column("doc_id").to_pylist(), batch.column("version").to_pylist()
            for i, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                shared = lists[i].values
                if shared is None or low == high:
                    continue
                known = shared.field("anchor").to_numpy()
                order = np.argsort(known)
                place = order[np.minimum(np.searchsorted(known, anchor[low:high], sorter=order), len(known) - 1)]
                hit = np.flatnonzero(known[place] == anchor[low:high])
                group = shared.field("grp").to_numpy(zero_copy_only=False)[place[hit]]
                large = shared.field("large").to_numpy(zero_copy_only=False)[place[hit]].astype(bool)
                at = first[low:high][hit]
                if large.any():
                    single = at[large]
                    own = ngram_hashes(words[single[0] : single[-1] + n], n)[single - single[0]].view(np.int64)
                    out += [(g, ids[i], versions[i], a - begin[i], words[a : a + n].tobytes()) for g, a in zip(own.tolist(), single.tolist())]
                at, group = at[~large], group[~large]
                if len(at):
                    cuts = np.flatnonzero((np.diff(at) > 1) | (np.diff(group) != 0))
                    for a, b in zip(np.append(0, cuts + 1).tolist(), np.append(cuts, len(at) - 1).tolist()):
                        out.append(
                            (int(group[a]), ids[i], versions[i], at[a] - begin[i], words[at[a] : at[b] + n].tobytes())
                        )
            columns = zip(*out) if out else [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            yield pa.record_batch(
                [pa.array(list(c), k) for c, k in zip(columns, kinds)], ["grp", "doc_id", "version", "start", "words"]
            )

    return run


def _match(n: int):
    """Stream stretches, sorted by group and document, through each group's automaton: repeated words of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = doc = None
        automaton, whole, waiting = SuffixAutomaton(), set(), []
        for batch in batches:
            out: list[tuple] = []
            columns = [batch.column(c).to_pylist() for c in ("grp", "doc_id", "version", "start", "words")]
            for g, doc_id, version, start, packed in zip(*columns):
                if g != group:
                    automaton, whole, waiting, group, doc = SuffixAutomaton(), set(), [], g, doc_id
                if doc_id != doc:  # what a document brings counts for those after it
                    for words, known in waiting:
                        if words not in whole:
                            whole.add(words)
                            sequence = np.frombuffer(words, np.int64)
                            for a, b in zip(*_runs(known)) if len(known) else ():
                                automaton.add(sequence[a - n + 1 : b + 1].tolist())
                    waiting, doc = [], doc_id
                size = len(packed) // 8
                if packed in whole:
                    out.append((doc_id, version, start, start + size))
                    continue
                match = np.array(automaton.matches(np.frombuffer(packed, np.int64).tolist()))
                ends = np.flatnonzero(match >= n)
                if len(ends):
                    out += [(doc_id, version, start + a - n + 1, start + b + 1) for a, b in zip(*_runs(ends))]
                waiting.append((packed, np.flatnonzero(match[n - 1 :] < n) + n - 1))
            columns = zip(*out) if out else [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
            yield pa.record_batch(
                [pa.array(list(c), k) for c, k in zip(columns, kinds)], ["doc_id", "version", "start", "end"]
            )

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        texts, removed, count = [], [], []
        rows = zip(batch.column("text").to_pylist(), batch.column("version").to_pylist(), batch.column("repeated"))
        for text, version, spans in rows:
            words = (text or "").encode().split()
            gone = np.zeros(len(words), bool)
            if spans.values is not None:
                for span in spans.as_py():
                    if span["version"] == version:
                        gone[span["start"] : span["end"]] = True
            texts.append(
                b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words).decode()
            )
            removed.append(int(gone.sum()))
            count.append(len(words))
        columns = [
            batch.column("doc_id"),
            pa.array(count, pa.int64()),
            pa.array(removed, pa.int64()),
            pa.array(texts, pa.string()),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, n: int = 13) -> DataFrame:
    """Remove every word in a window of ``n`` words that a document with a smaller id holds too.

    ``docs`` has ``doc_id, text``.  Returns ``doc_id, n_words, n_removed`` and ``text``, the words kept, joined by single
    spaces.  Windows are judged on the input, not on what is left.  Null and empty texts have no words.  Documents with
    a null id are compared with none and stay whole; repeated rows, having equal ids, don't repeat one another.  Other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("version"))
    anchors = docs.filter("doc_id is not null").select("doc_id", "text").mapInArrow(
        _anchors(n), "doc_id long, anchor long"
    )
    together = Window.partitionBy("anchor")
    shared = anchors.select(
        "doc_id", "anchor", F.count("*").over(together).alias("n"), F.min("doc_id").over(together).alias("grp")
    ).filter("n > 1")
    entry = F.struct("anchor", "grp", (F.col("n") > MAX_GROUP).alias("large"))
    shared = shared.groupBy("doc_id").agg(F.collect_list(entry).alias("shared"))

    placed = docs.repartition("doc_id")  # both joins read this one shuffle
    stretches = placed.join(shared, "doc_id").mapInArrow(_stretches(n), STRETCH)
    stretches = stretches.repartition("grp").sortWithinPartitions("grp", "doc_id", "version", "start")
    found = stretches.mapInArrow(_match(n), "doc_id long, version long, start int, end int")
    repeated = found.groupBy("doc_id").agg(F.collect_list(F.struct("version", "start", "end")).alias("repeated"))
    return placed.join(repeated, "doc_id", "left").mapInArrow(
        _remove, "doc_id long, n_words long, n_removed long, text string"
    )

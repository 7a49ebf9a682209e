"""SentencePiece encoding with the N best segmentations, and decoding.

A text is cut wherever no piece of the vocabulary can reach across, which leaves words with their leading spaces.  Each
word is a lattice of pieces.  A forward Viterbi pass gives the best score from the word's start to every position; these
scores are exact heuristics for an A* search that runs backward from the word's end and yields segmentations best first.
The N best segmentations of a text change at most N - 1 of its words, those whose second-best segmentation costs least.

The vocabulary file is read, never trained.  Pieces are scored as a unigram model would, by a Zipf law over their ranks.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import slices

#: Scores are whole numbers of this many to one nat, so that sums don't depend on their order.
UNIT = 1 << 16
NO_SECOND = 1 << 50
_STEP = 0x9E3779B97F4A7C15
EDITS = "array<struct<at:int,old:int,ids:array<int>>>"
SCHEMA = f"ids array<int>, score double, others array<struct<score:double,edits:{EDITS}>>"


class Vocabulary:
    """The pieces of a SentencePiece model file, with spaces in place of the mark that stands for them."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        numbers = range(model.get_piece_size())
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in numbers if model.is_byte(i)}
        normal = [
            i for i in numbers if not (
                model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
            )
        ]
        normal.sort(key=lambda i: (-model.get_score(i), i))
        self.text = {i: model.id_to_piece(i).replace("▁", " ") for i in normal}
        total = math.log(sum(1 / (rank + 2.7) for rank in range(len(normal))))
        self.cost = {i: round(UNIT * (math.log(rank + 2.7) + total)) for rank, i in enumerate(normal)}
        self.byte_cost = max(self.cost.values()) + 10 * UNIT
        #: Every beginning of a piece, with the piece's id if it is one itself, else -1.
        self.starts: dict[str, int] = {}
        for i, piece in self.text.items():
            for end in range(1, len(piece)):
                self.starts.setdefault(piece[:end], -1)
            self.starts[piece] = i
        if any("\n" in p or " " in p.lstrip(" ") for p in self.text.values()):
            raise ValueError("the vocabulary has pieces that reach across words")
        spelled = [self.text[i].encode() if i in self.text else b"" for i in numbers]
        for byte, i in self.byte_ids.items():
            spelled[i] = bytes([byte])
        beginnings = {hash_: i for hash_, i in zip(map(self._hash, self.starts), self.starts.values())}
        self.hashes = np.array(sorted(beginnings), np.uint64)
        self.pieces = np.array([beginnings[h] for h in self.hashes.tolist()])
        self.costs = np.array([self.cost.get(i, 0) for i in numbers])
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.length = np.array([len(s) for s in spelled])
        self.at = np.cumsum(self.length) - self.length

    @staticmethod
    def _hash(text: str) -> int:
        value = 0
        for c in text:
            value = (value * _STEP + ord(c) + 1) % (1 << 64)
        return value

    def _edges(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and id of every piece in words laid end to end; -1 marks a character spelled in bytes."""
        at, value, found = np.arange(len(codes)), np.zeros(len(codes), np.uint64), []
        single = np.zeros(len(codes), bool)
        length = 0
        while len(at):
            value = value * np.uint64(_STEP) + codes[at + length] + np.uint64(1)
            length += 1
            place = np.minimum(np.searchsorted(self.hashes, value), len(self.hashes) - 1)
            begins = self.hashes[place] == value
            at, value, piece = at[begins], value[begins], self.pieces[place[begins]]
            whole = piece >= 0
            found.append((at[whole], np.full(whole.sum(), length), piece[whole]))
            if length == 1:
                single[at[whole]] = True
            more = at + length < ends[at]
            at, value = at[more], value[more]
        bare = np.flatnonzero(~single)
        found.append((bare, np.ones(len(bare), int), np.full(len(bare), -1)))
        return tuple(np.concatenate(x) for x in zip(*found))

    def two_best(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For many words at once: costs of the best and second-best segmentations, and the best ones' ids and lengths."""
        sizes = np.array([len(w) for w in words])
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        last = np.cumsum(sizes)
        word = np.repeat(np.arange(len(words)), sizes)
        start, length, piece = self._edges(codes, last[word])
        spelled = 1 + (codes > 0x7F) + (codes > 0x7FF).astype(int) + (codes > 0xFFFF)
        cost = np.where(piece >= 0, self.costs[piece], self.byte_cost * spelled[start])
        # A word of n characters has n + 1 nodes; nodes at the same depth are settled together.
        depth = start - (last - sizes)[word[start]] + length
        source = start + word[start]
        target = source + length
        order = np.lexsort((target, depth))
        depth, source, target, cost, piece = (x[order] for x in (depth, source, target, cost, piece))
        first = np.flatnonzero(np.append(True, target[1:] != target[:-1]))
        levels = np.searchsorted(depth[first], np.arange(1, sizes.max() + 2))
        best, second = np.zeros(len(codes) + len(words), np.int64), np.full(len(codes) + len(words), NO_SECOND)
        back = np.zeros(len(best), int)
        bounds = np.append(first, len(target))
        for low, high in zip(levels[:-1], levels[1:]):
            a, b = bounds[low], bounds[high]
            cuts = first[low:high] - a
            rank = np.arange(b - a) - np.repeat(cuts, np.diff(np.append(cuts, b - a)))
            total = best[source[a:b]] + cost[a:b]
            least = np.minimum.reduceat((total << 7) | rank, cuts)
            winner, node = cuts + (least & 127), target[first[low:high]]
            best[node], back[node] = least >> 7, winner + a
            total[winner] = second[source[a:b]][winner] + cost[a:b][winner]
            second[node] = np.minimum(np.minimum.reduceat(total, cuts), NO_SECOND)
        ends = last + np.arange(len(words))
        at, left, found = ends.copy(), np.arange(len(words)), []
        firsts = ends - sizes
        while len(left):
            edge = back[at]
            at = source[edge]
            found.append((left, piece[edge], at - left))
            more = at > firsts[left]
            at, left = at[more], left[more]
        owner, ids, place = (np.concatenate(x[::-1]) for x in zip(*found))  # last pieces were found first
        order = np.argsort(owner, kind="stable")
        owner, ids, place = owner[order], ids[order], place[order]
        count = np.where(ids >= 0, 1, spelled[place])
        spread, first = np.repeat(ids, count), np.cumsum(count) - count
        for i in np.flatnonzero(ids < 0).tolist():
            spread[first[i] : first[i] + count[i]] = self._bytes(chr(int(codes[place[i]])))
        return best[ends], second[ends], spread, np.bincount(owner, count, len(words)).astype(int)

    def _bytes(self, character: str) -> tuple[int, ...]:
        """The byte pieces of a character; half of a surrogate pair counts as three question marks."""
        spelled = character.encode("utf-8", "replace")
        return tuple(self.byte_ids[b] for b in (spelled if len(spelled) > 1 or ord(character) < 128 else spelled * 3))

    def n_best(self, word: str, n: int) -> list[tuple[int, tuple[int, ...]]]:
        """The ``n`` cheapest segmentations of a word (all, if fewer) as cost and ids, cheapest first."""
        size, starts, cost = len(word), self.starts, self.cost
        into: list[list[tuple]] = [[] for _ in range(size + 1)]
        best = [0] + [NO_SECOND] * size
        for i in range(size):
            here, end, single = best[i], i + 1, False
            while end <= size and (piece := starts.get(word[i:end])) is not None:
                if piece >= 0:
                    step = cost[piece]
                    into[end].append((i, step, (piece,)))
                    if here + step < best[end]:
                        best[end] = here + step
                    single |= end == i + 1
                end += 1
            if not single:  # the character is spelled in bytes
                ids = self._bytes(word[i])
                step = self.byte_cost * len(ids)
                into[i + 1].append((i, step, ids))
                best[i + 1] = min(best[i + 1], here + step)
        found: list[tuple[int, tuple[int, ...]]] = []
        # Of equal estimates, the path nearer to the start goes first, so that ties can't delay a result.
        heap, made = [(best[size], size, 0, 0, None)], 0
        while heap and len(found) < n:
            _, i, _, behind, path = heapq.heappop(heap)
            if not i:
                ids: list[int] = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append((behind, tuple(ids)))
                continue
            for j, step, piece in into[i]:
                made += 1
                heapq.heappush(heap, (behind + step + best[j], j, made, behind + step, (piece, path)))
        return found


def _gather(values: np.ndarray, at: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Concatenate the slices of ``values`` that begin at ``at``."""
    ends = np.cumsum(length)
    return values[np.repeat(at - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)]


class Encoder:
    """Encodes texts; best segmentations of recent words are kept, up to ``max_words`` of them."""

    WORD = re.compile(r" *[^ \n]+|\n| +")

    def __init__(self, vocabulary: Vocabulary, n: int, max_words: int = 200_000):
        self.vocabulary, self.n, self.max_words = vocabulary, n, max_words
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.table: list[np.ndarray] = []  # cost, gap to the second best, first id's place, number of ids
        self.ids: list[np.ndarray] = []
        self.used = 0
        self.ranked: dict[str, list] = {}

    def learn(self, texts: list[str | None]) -> list[list[str]]:
        """The words of each text, with those not yet known segmented all at once."""
        if len(self.known) > self.max_words:
            self._forget()
        split = [self.WORD.findall(" " + text) if text else [] for text in texts]
        new = sorted(set(chain.from_iterable(split)).difference(self.known), key=len)
        for i in range(0, len(new), 1 << 13):
            best, second, ids, sizes = self.vocabulary.two_best(new[i : i + (1 << 13)])
            self.table.append(
                np.stack([best, np.minimum(second - best, NO_SECOND), self.used + np.cumsum(sizes) - sizes, sizes])
            )
            self.ids.append(ids.astype(np.int32))
            self.used += len(ids)
        if new:
            self.table, self.ids = [np.hstack(self.table)], [np.concatenate(self.ids)]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        return split

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, float, list[dict]]]:
        """For each text, ids and score of the best segmentation, and the others as changes to it, best first."""
        out = []
        for words in self.learn(texts):
            if not words:
                out.append((np.zeros(0, np.int32), 0.0, []))
                continue
            numbers = np.fromiter(map(self.known.__getitem__, words), int, len(words))
            cost, gap, at, length = self.table[0][:, numbers]
            total = int(cost.sum())
            out.append((_gather(self.ids[0], at, length), -total / UNIT, self._others(words, total, gap, at, length)))
        return out

    def _choices(self, word: str, at: int, length: int) -> list[tuple[int, tuple[int, ...]]]:
        """The word's segmentations, beginning with the one that is in the text's best."""
        if word not in self.ranked:
            if len(self.ranked) > self.max_words // 10:
                self.ranked.clear()
            best, found = tuple(self.ids[0][at : at + length].tolist()), self.vocabulary.n_best(word, self.n)
            self.ranked[word] = [(found[0][0], best), *[x for x in found if x[1] != best]][: self.n]
        return self.ranked[word]

    def _others(self, words: list[str], total: int, gap: np.ndarray, at: np.ndarray, length: np.ndarray) -> list[dict]:
        n = self.n
        if n < 2:
            return []
        near = np.argpartition(gap, n - 2)[: n - 1] if len(gap) > n - 1 else np.arange(len(gap))
        near = sorted(int(i) for i in near if gap[i] < NO_SECOND)
        choices = [self._choices(words[i], at[i], length[i]) for i in near]
        heap, seen, out = [(total, (0,) * len(near))], set(), []
        while heap and len(out) < n:
            cost, pick = heapq.heappop(heap)
            edits = [
                {"at": int(length[: near[k]].sum()), "old": int(length[near[k]]), "ids": list(choices[k][c][1])}
                for k, c in enumerate(pick) if c
            ]
            out.append({"score": -cost / UNIT, "edits": edits})
            for k, c in enumerate(pick):
                later = (*pick[:k], c + 1, *pick[k + 1 :])
                if c + 1 < len(choices[k]) and later not in seen:
                    seen.add(later)
                    heapq.heappush(heap, (cost + choices[k][c + 1][0] - choices[k][c][0], later))
        return out[1:]


@lru_cache(1)
def _vocabulary(model_path: str) -> Vocabulary:
    return Vocabulary(model_path)


@lru_cache(1)
def _encoder(model_path: str, n: int) -> Encoder:
    """A worker process goes on with what it learned in earlier tasks."""
    return Encoder(_vocabulary(model_path), n)


def apply_edits(ids: list[int], edits: list[dict]) -> list[int]:
    """The segmentation that ``edits`` make of the best one."""
    for edit in sorted(edits, key=lambda e: -e["at"]):
        ids = [*ids[: edit["at"]], *edit["ids"], *ids[edit["at"] + edit["old"] :]]
    return ids


def _added(df: DataFrame, ddl: str) -> str:
    return ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields], ddl])


def encode(docs: DataFrame, model_path: str, n: int = 4) -> DataFrame:
    """The ``n`` best segmentations of every text of ``docs`` (``doc_id, text``).

    Returns ``doc_id, text, ids`` (the best segmentation), ``score`` (its log probability) and ``others``: score and edits
    of each further one, best first.  An edit replaces ``old`` pieces from place ``at`` by ``ids``; ``apply_edits`` makes
    the whole list.  Equally good segmentations come in an order that depends on the text alone.

    A null or empty text has no pieces and no others.  A character outside the vocabulary is spelled in byte pieces.
    Repeated rows give repeated results.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    others = pa.list_(
        pa.struct(
            [
                ("score", pa.float64()),
                (
                    "edits",
                    pa.list_(pa.struct([("at", pa.int32()), ("old", pa.int32()), ("ids", pa.list_(pa.int32()))])),
                ),
            ]
        )
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_path, n)
        for batch in slices(batches, "text", 1 << 20):
            found = encoder.encode(batch.column("text").to_pylist())
            offsets = np.cumsum([0, *[len(ids) for ids, _, _ in found]]).astype(np.int32)
            ids = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([ids for ids, _, _ in found]), pa.int32()))
            columns = [
                *batch.columns,
                ids,
                pa.array([s for _, s, _ in found], pa.float64()),
                pa.array([o for _, _, o in found], others),
            ]
            yield pa.record_batch(columns, [*batch.schema.names, "ids", "score", "others"])

    return docs.mapInArrow(run, _added(docs, SCHEMA))


def decode(pieces: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded string``, the text that the column ``ids`` spells; null or no ids give an empty text.

    Byte pieces that make no valid UTF-8 are read as replacement characters.  A column ``decoded`` is replaced.
    """
    pieces = pieces.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = _vocabulary(model_path)
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            lists = batch.column("ids")
            texts = []
            for i in range(len(lists)):
                ids = lists[i].values
                ids = ids.to_numpy(zero_copy_only=False) if ids is not None else np.zeros(0, int)
                texts.append(_gather(v.spelled, v.at[ids], v.length[ids]).tobytes()[1:].decode("utf-8", "replace"))
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return pieces.mapInArrow(run, _added(pieces, "decoded string"))

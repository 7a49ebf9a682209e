"""Near-duplicate documents: Jaccard similarity of word-shingle sets, found exactly with signature trees.

1. Every document becomes its set of shingle hashes.  Equal sets are one node from here on.
2. Two similar sets must share a shingle among the first few of each in any common order.  Sets are grouped by these
   shingles.  Shingles that very many sets hold come last in the order, so they hardly ever form groups.
3. In a group, each set is a bitmap of its hashed shingles.  Bitmaps form a tree whose nodes hold the OR of those below
   and their range of sizes.  The tree is walked against itself, and node pairs that cannot overlap enough are left out.
   What remains connects sets that may be similar.
4. The shingles of the sets so connected are fetched, and pairs that are not yet connected are compared exactly.

Pairs inside a component are never listed: once two sets are connected, nothing more is asked about them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.components import connected_components, lowest_places
from linkrank.llm.words import mix, ngram_hashes, slices, span_hashes, text_bytes, word_spans
from linkrank.operators.checkpoint import reliable_checkpoint

#: Groups with more sets than this are passed on whole instead of being searched in one task.
MAX_GROUP = 20_000
#: Shingles of one cluster that one task compares.
MAX_SHINGLES = 4_000_000
FANOUT = 8


def shingle_sets(texts: pa.Array, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Row number and hash of every distinct shingle, in that order; A-Z count as a-z.

    A text of fewer than ``n`` words has one shingle, all of them; one without words has none.
    """
    buf, offsets = text_bytes(texts)
    starts, ends, row = word_spans(buf, offsets)
    hashes = span_hashes(buf, starts, ends, fold_case=True)
    shingles = ngram_hashes(hashes, n)
    whole = row[n - 1 :] == row[: len(shingles)] if len(shingles) else np.zeros(0, bool)
    rows, found = [row[: len(shingles)][whole]], [shingles[whole]]
    words = np.bincount(row, minlength=len(texts))
    first = np.cumsum(words) - words
    for size in range(1, n):
        short = np.flatnonzero(words == size)
        if len(short):
            rows.append(short)
            found.append(ngram_hashes(hashes, size)[first[short]])
    row, shingle = np.concatenate(rows), np.concatenate(found).view(np.int64)
    order = np.lexsort((shingle, row))
    row, shingle = row[order], shingle[order]
    new = np.append(True, (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1]))[: len(row)]
    return row[new], shingle[new]


def _set_keys(row: np.ndarray, shingle: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each row's set and a hash of it."""
    size = np.bincount(row, minlength=rows)
    sums = np.zeros(len(shingle) + 1, np.uint64)
    np.cumsum(mix(shingle.view(np.uint64)), out=sums[1:])
    end = np.cumsum(size)
    return size, mix(sums[end] - sums[end - size] + size.astype(np.uint64)).view(np.int64)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Bitmap of a set, with two to four bits for each shingle; a shorter one is the OR of a longer one's parts."""
    bits = np.zeros(1 << max(8, int(2 * len(shingles) - 1).bit_length()), np.uint8)
    bits[shingles.view(np.uint64) & np.uint64(len(bits) - 1)] = 1
    return np.packbits(bits, bitorder="little").view(np.uint64)


class _Tree:
    """Bitmaps of one length under nodes that combine ``FANOUT`` each; level 0 holds the sets themselves."""

    def __init__(self, places: np.ndarray, bits: np.ndarray, size: np.ndarray):
        order = np.lexsort((bits[:, 0], size))
        self.places, bits, size = places[order], bits[order], size[order]
        count = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [(bits, count, size, size)]
        while len(bits) > 1:
            cuts = np.arange(0, len(bits), FANOUT)
            bits = np.bitwise_or.reduceat(bits, cuts)
            _, count, low, high = self.levels[-1]
            self.levels.append(
                (
                    bits,
                    np.minimum.reduceat(count, cuts),
                    np.minimum.reduceat(low, cuts),
                    np.maximum.reduceat(high, cuts),
                )
            )


def _may_link(a: tuple, b: tuple, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Which node pairs can hold sets x and y with ``100 * |x & y| >= percent * |x | y|``.

    Each bit of x that y lacks stands for at least one shingle of x outside y, which bounds their overlap.
    """
    (bits_a, count_a, low_a, high_a), (bits_b, count_b, low_b, high_b) = a, b
    both = np.bitwise_count(bits_a[i] & bits_b[j]).sum(axis=1, dtype=np.int64)
    most_a = high_a[i] - np.maximum(count_a[i] - both, 0)
    most_b = high_b[j] - np.maximum(count_b[j] - both, 0)
    return (100 + percent) * np.minimum(most_a, most_b) >= percent * (low_a[i] + low_b[j])


def link_sets(bits: list[np.ndarray], size: np.ndarray, check: Callable | None = None, percent: int = 75) -> np.ndarray:
    """For each set the lowest place it is connected with, by pairs that may link and pass ``check(i, j)``, if given."""
    label = np.arange(len(bits))

    def connect(i: np.ndarray, j: np.ndarray) -> None:
        nonlocal label
        while len(i):
            apart = label[i] != label[j]
            i, j = i[apart], j[apart]
            a, b, i, j = (i[:64], j[:64], i[64:], j[64:]) if check else (i, j, i[:0], j[:0])
            if check and len(a):
                passed = np.array([check(x, y) for x, y in zip(a, b)], bool)
                a, b = a[passed], b[passed]
            if len(a):
                label = lowest_places(
                    len(label), np.concatenate([np.arange(len(label)), a]), np.concatenate([label, b])
                )

    length = np.array([len(b) for b in bits])
    trees = {
        n: _Tree(
            at := np.flatnonzero(length == n), np.stack([bits[i] for i in at]), size[at]
        ) for n in np.unique(length).tolist()
    }
    for n, tree in trees.items():
        pairs = [(tree, tree)]
        if 2 * n in trees:  # sizes of similar sets differ by less than a factor of two
            longer = trees[2 * n]
            folded = longer.levels[0][0].reshape(-1, 2, n)
            pairs.append((tree, _Tree(longer.places, folded[:, 0] | folded[:, 1], longer.levels[0][2])))
        for a, b in pairs:
            # Comparing all with the middle set first connects most of a group of copies at once.
            j = np.arange(len(b.places))
            i = np.full(len(j), len(a.places) // 2)
            near = _may_link(a.levels[0], b.levels[0], i, j, percent)
            connect(a.places[i[near]], b.places[j[near]])
            top_a, top_b = len(a.levels) - 1, len(b.levels) - 1
            stack = [(top_a, top_b, np.zeros(1, int), np.zeros(1, int))]
            while stack:
                level_a, level_b, i, j = stack.pop()
                if len(i) > 1 << 14:
                    half = len(i) // 2
                    stack += [(level_a, level_b, i[half:], j[half:]), (level_a, level_b, i[:half], j[:half])]
                    continue
                near = _may_link(a.levels[level_a], b.levels[level_b], i, j, percent)
                i, j = i[near], j[near]
                if not level_a and not level_b:
                    connect(a.places[i], b.places[j])
                    continue
                # Leave out pairs of nodes whose sets are all connected already.
                if len(i):
                    low_a, high_a = _label_range(label[a.places], level_a)
                    low_b, high_b = _label_range(label[b.places], level_b)
                    apart = (low_a[i] != high_b[j]) | (low_b[j] != high_a[i])
                    i, j = i[apart], j[apart]
                if level_a >= level_b:
                    i, j = _children(i, j, len(a.levels[level_a - 1][0]))
                    level_a -= 1
                else:
                    j, i = _children(j, i, len(b.levels[level_b - 1][0]))
                    level_b -= 1
                if a is b and level_a == level_b:
                    i, j = i[i <= j], j[i <= j]
                if len(i):
                    stack.append((level_a, level_b, i, j))
    return label


def _label_range(label: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    cuts = np.arange(0, len(label), FANOUT**level)
    return np.minimum.reduceat(label, cuts), np.maximum.reduceat(label, cuts)


def _children(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    below = (i[:, None] * FANOUT + np.arange(FANOUT)).ravel()
    return below[below < n], np.repeat(j, FANOUT)[below < n]


def _groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Cut a stream that is sorted by ``column`` so that no value is spread over two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column).to_numpy()
        cut = int(np.searchsorted(values, values[-1]))
        if held and held[-1].column(column)[-1].as_py() != values[0]:
            yield pa.Table.from_batches(held)
            held = []
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _cuts(values: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal values, and the end."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def _first_seen(key: np.ndarray, seen: set[int], most: int = 500_000) -> tuple[np.ndarray, set[int]]:
    """Which places hold a key for the first time, and the keys seen so far; beyond ``most`` the memory starts anew."""
    new = np.zeros(len(key), bool)
    new[np.unique(key, return_index=True)[1]] = True
    new &= np.array([k not in seen for k in key.tolist()], bool)
    if len(seen) > most:
        return new, set(key.tolist())
    seen.update(key[new].tolist())
    return new, seen


def _scan(n: int, keep: int = 50_000):
    """One row per document (``doc_id, size, key, bits``), and each task's most frequent shingles (``shingle, times``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted, times, docs, seen = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, set()
        names = ["doc_id", "size", "key", "bits", "shingle", "times"]
        for batch in slices(batches, "text"):
            row, shingle = shingle_sets(batch.column("text"), n)
            size, key = _set_keys(row, shingle, batch.num_rows)
            new, seen = _first_seen(key, seen)
            parts = np.split(shingle, np.cumsum(size)[:-1])
            bits = [bitmap(p).tobytes() if fresh and len(p) else None for p, fresh in zip(parts, new)]
            empty = pa.nulls(batch.num_rows, pa.int64())
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(size), pa.array(key), pa.array(bits, pa.binary()), empty, empty],
                names,
            )
            found, repeats = np.unique(shingle[new[row]], return_counts=True)
            docs += int(new.sum())
            counted, places = np.unique(np.concatenate([counted, found[repeats > 1]]), return_inverse=True)
            times = np.bincount(places, np.concatenate([times, repeats[repeats > 1]]), len(counted)).astype(np.int64)
            if len(counted) > 4 * keep:
                best = np.sort(np.argpartition(-times, keep)[:keep])
                counted, times = counted[best], times[best]
        often = times >= max(3, docs // 1000)
        none = pa.nulls(int(often.sum()), pa.int64())
        yield pa.record_batch(
            [none, none, none, pa.nulls(len(none), pa.binary()), pa.array(counted[often]), pa.array(times[often])],
            names,
        )

    return run


def _prefixes(n: int, last: np.ndarray, percent: int):
    """The shingles that a set must share one of with any similar set: ``shingle, key``.

    Copies in one task send their rows once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches, "text"):
            row, shingle = shingle_sets(batch.column("text"), n)
            size, key = _set_keys(row, shingle, batch.num_rows)
            new, seen = _first_seen(key, seen)
            row, shingle, size = row[new[row]], shingle[new[row]], np.where(new, size, 0)
            late = last[
                np.minimum(np.searchsorted(last, shingle), len(last) - 1)
            ] == shingle if len(last) else np.zeros(len(shingle), bool)
            order = np.lexsort((shingle, late, row))
            row, shingle = row[order], shingle[order]
            place = np.arange(len(row)) - (np.cumsum(size) - size)[row]
            first = place <= size[row] - -(-percent * size[row] // 100)
            yield pa.record_batch([pa.array(shingle[first]), pa.array(key[row[first]])], ["shingle", "key"])

    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by shingle, the groups of sets that share one: ``grp, key``, each group once.

    The members of a group of over ``MAX_GROUP`` sets are returned as links to its first: ``key, other``.
    """
    seen: set[int] = set()
    shingle, held, first = None, np.zeros(0, np.int64), None

    def close(keys: np.ndarray) -> pa.RecordBatch | None:
        group = int(mix(mix(keys.view(np.uint64)).sum(keepdims=True)).view(np.int64)[0])
        if len(keys) < 2 or group in seen:
            return None
        seen.add(group)
        return rows(np.full(len(keys), group), keys, None)

    def rows(group, keys, other) -> pa.RecordBatch:
        none = pa.nulls(len(keys), pa.int64())
        return pa.record_batch(
            [
                none if group is None else pa.array(group),
                pa.array(keys),
                none if other is None else pa.array(np.full(len(keys), other)),
            ],
            ["grp", "key", "other"],
        )

    for batch in batches:
        if len(seen) > 1_000_000:
            seen.clear()
        values, keys = batch.column("shingle").to_numpy(), batch.column("key").to_numpy()
        if not len(values):
            continue
        cuts = _cuts(values)
        # Nearly all shingles belong to one set: only runs of several rows, and the first and last, need a look.
        runs = np.flatnonzero(
            (np.diff(cuts) > 1) | (np.arange(len(cuts) - 1) == 0) | (np.arange(len(cuts) - 1) == len(cuts) - 2)
        )
        out = []
        for r in runs.tolist():
            own = np.unique(keys[cuts[r] : cuts[r + 1]])
            if values[cuts[r]] != shingle:
                if first is None:
                    out.append(close(held))
                shingle, held, first = values[cuts[r]], own, None
            elif first is None:
                held = np.union1d(held, own)
            else:
                out.append(rows(None, own, first))
            if first is None and len(held) > MAX_GROUP:
                first = int(held[0])
                out.append(rows(None, held, first))
        if out := [x for x in out if x is not None]:
            yield pa.Table.from_batches(out).combine_chunks().to_batches()[0]
    if first is None and (last := close(held)) is not None:
        yield last


def _candidates(percent: int):
    """From groups with bitmaps, sorted by group, links between sets that may be similar: ``a, b``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, "grp"):
            cuts = _cuts(table.column("grp").to_numpy())
            keys, size = table.column("key").to_numpy(), table.column("size").to_numpy()
            bits = [np.frombuffer(b, np.uint64) for b in table.column("bits").to_pylist()]
            a, b = [], []
            for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                label = link_sets(bits[low:high], size[low:high], None, percent) + low
                linked = np.flatnonzero(label != np.arange(low, high)) + low
                a.append(keys[linked])
                b.append(keys[label[linked - low]])
            yield pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return run


def _compare(percent: int):
    """Exact links that connect the similar sets of one task: ``a, b``."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        keys = table.column("key").to_numpy()
        sets = [np.frombuffer(s, np.int64) for s in table.column("shingles").to_pylist()]
        size = np.array([len(s) for s in sets])

        def similar(i: int, j: int) -> bool:
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            return 100 * both >= percent * (size[i] + size[j] - both)

        label = link_sets([bitmap(s) for s in sets], size, similar, percent)
        return pa.table({"a": keys, "b": keys[label]})

    return run


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Size of each document's shingle set and its component: ``doc_id, n_shingles, component_id``.

    ``docs`` has ``doc_id, text``.  Two documents link if ``100 * |x & y| >= percent * |x | y|`` for their sets of
    distinct ``n``-word shingles; ``component_id`` is the smallest id reachable by links.  Documents without words have
    an empty set and stand alone.  Repeated rows give repeated results in one component; a null id is never the smallest
    unless all are null.  Other columns are ignored.  Equal sets are recognised by a 64-bit hash.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scanned = reliable_checkpoint(
        docs.mapInArrow(_scan(n), "doc_id long, size long, key long, bits binary, shingle long, times long")
    )
    common = scanned.filter("shingle is not null").groupBy("shingle").agg(F.sum("times").alias("times"))
    last = np.sort(
        np.array([r["shingle"] for r in common.orderBy(F.desc("times"), "shingle").limit(50_000).collect()], np.int64)
    )
    rows = scanned.filter("shingle is null").select("doc_id", "size", "key")
    # One bitmap for each distinct set, and the smallest id of all rows that hold it.
    nodes = scanned.filter("size > 0").groupBy("key").agg(
        F.first("size").alias("size"), F.first("bits", ignorenulls=True).alias("bits"), F.min("doc_id").alias("doc_id")
    )

    prefixes = docs.mapInArrow(_prefixes(n, last, percent), "shingle long, key long")
    shared = prefixes.repartition("shingle").sortWithinPartitions("shingle").mapInArrow(
        _shared, "grp long, key long, other long"
    )
    shared = reliable_checkpoint(shared)
    groups = shared.filter("grp is not null").select("grp", "key").distinct().join(nodes.drop("doc_id"), "key")
    may = groups.repartition("grp").sortWithinPartitions("grp").mapInArrow(_candidates(percent), "a long, b long")
    whole = shared.filter("other is not null").select(F.col("key").alias("a"), F.col("other").alias("b"))
    clusters = connected_components(may.union(whole)).select(
        F.col("node").alias("key"), F.col("component").alias("cluster")
    )

    links = _links(docs, clusters.join(nodes.drop("bits"), "key"), n, percent)
    joined = rows.join(connected_components(links).withColumnRenamed("node", "key"), "key", "left")
    named = F.coalesce("component", "key")
    least = joined.filter("size > 0").groupBy(named.alias("component")).agg(F.min("doc_id").alias("component_id"))
    alone = joined.filter("size = 0").select(
        "doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id")
    )
    found = joined.filter("size > 0").withColumn("component", named).join(least, "component")
    return found.select("doc_id", F.col("size").alias("n_shingles"), "component_id").union(alone)


def _links(docs: DataFrame, members: DataFrame, n: int, percent: int) -> DataFrame:
    """Exact links (``a, b``) that connect the similar sets of each cluster; ``members`` has ``key, cluster, size, doc_id``.

    A cluster too large for one task is cut into parts, and a few of its sets visit all of them.  If that does not
    connect the whole cluster, the sets outside its largest component visit every part in a second pass.
    """

    def pack(batch: pa.RecordBatch) -> tuple[np.ndarray, list[bytes]]:
        row, shingle = shingle_sets(batch.column("text"), n)
        size, key = _set_keys(row, shingle, batch.num_rows)
        return key, [s.tobytes() for s in np.split(shingle, np.cumsum(size)[:-1])]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            key, packed = pack(batch)
            own = np.flatnonzero(key == batch.column("key").to_numpy())
            columns = [batch.column(c).take(pa.array(own)) for c in ("key", "cluster", "parts")]
            yield pa.record_batch(
                [*columns, pa.array([packed[i] for i in own], pa.binary())], ["key", "cluster", "parts", "shingles"]
            )

    def fetch_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            key, packed = pack(batch)
            yield pa.record_batch([pa.array(key), pa.array(packed, pa.binary())], ["key", "shingles"])

    parts = members.groupBy("cluster").agg(F.ceil(F.sum("size") / MAX_SHINGLES).cast("int").alias("parts"))
    wanted = reliable_checkpoint(members.join(parts, "cluster").select("doc_id", "key", "cluster", "parts"))
    sets = docs.join(wanted, "doc_id").select("key", "cluster", "parts", "text").mapInArrow(
        fetch, "key long, cluster long, parts int, shingles binary"
    )
    nameless = wanted.filter("doc_id is null").drop("doc_id")
    if nameless.limit(1).count():
        # Sets that only rows with a null id hold are found by their keys.
        found = docs.filter("doc_id is null").select("text").mapInArrow(fetch_all, "key long, shingles binary")
        found = found.dropDuplicates(["key"]).join(nameless, "key")
        sets = sets.union(found.select("key", "cluster", "parts", "shingles"))
    part = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    large = wanted.filter("parts > 1")
    if not large.limit(1).count():
        return sets.dropDuplicates(["key"]).groupBy("cluster").applyInArrow(_compare(percent), "a long, b long")

    sets = reliable_checkpoint(sets.dropDuplicates(["key"]).withColumn("part", part))
    everywhere = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    spread = sets.filter("parts > 1")
    guides = large.groupBy("cluster").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    guides = guides.select(F.explode(F.array("low", "high")).alias("key"))
    visits = spread.join(guides, "key", "left_semi").withColumn("part", everywhere)
    first = sets.union(visits).dropDuplicates(["key", "part"]).groupBy("cluster", "part").applyInArrow(
        _compare(percent), "a long, b long"
    )
    first = reliable_checkpoint(first)
    found = connected_components(first).withColumnRenamed("node", "key").join(large.select("key", "cluster"), "key")
    sizes = found.groupBy("cluster", "component").count()
    main = sizes.groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("component"))
    outside = found.join(main, ["cluster", "component"], "left_anti").select("key")
    # Visitors come in chunks, so that no task holds more than a part and a chunk.
    visitors = spread.join(outside, "key", "left_semi").withColumn("chunk", F.col("part"))
    chunks = visitors.select("cluster", "chunk").distinct()
    hosts = spread.join(chunks, "cluster").select("key", "cluster", "parts", "shingles", "part", "chunk")
    visitors = visitors.withColumn("part", everywhere).select(*hosts.columns)
    second = hosts.union(visitors).dropDuplicates(["key", "part", "chunk"])
    return first.union(second.groupBy("cluster", "part", "chunk").applyInArrow(_compare(percent), "a long, b long"))

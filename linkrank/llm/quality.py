"""Document quality from a linear-chain conditional random field over lines.

Each line of a document is labelled good or bad.  Its score is linear in features of the line and of the lines before
and after it, and neighbouring labels depend on each other.  The marginal probabilities of the forward-backward
algorithm, weighted by line length, give the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from linkrank.llm.words import mix, slices, span_hashes, text_bytes, word_spans

_LOWER, _UPPER, _DIGIT, _PLAIN, _SYMBOL, _WIDE = range(6)
_KIND = np.full(256, _SYMBOL)
_KIND[128:] = _WIDE
_KIND[ord("a") : ord("z") + 1] = _LOWER
_KIND[ord("A") : ord("Z") + 1] = _UPPER
_KIND[ord("0") : ord("9") + 1] = _DIGIT
_KIND[list(b" \t\r\n.,;:'\"?()-")] = _PLAIN


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, its length in bytes and its row number.  A null or empty text is one empty line."""
    buf, offsets = text_bytes(texts)
    breaks = np.flatnonzero(buf == 10)
    rows = np.concatenate([np.arange(len(texts)), np.searchsorted(offsets, breaks, "right") - 1])
    starts = np.concatenate([offsets[:-1], breaks + 1])
    order = np.lexsort((starts, rows))
    rows, starts = rows[order], starts[order]
    last = np.append(rows[1:] != rows[:-1], True)[: len(rows)]
    ends = np.where(last, offsets[rows + 1], np.append(starts[1:] - 1, 0)[: len(rows)])
    length = ends - starts

    share = []
    kinds = _KIND[buf]
    for kind in range(6):
        sums = np.concatenate([[0], np.cumsum(kinds == kind)])
        share.append((sums[ends] - sums[starts]) / np.maximum(length, 1))
    letters = share[_LOWER] + share[_UPPER] + share[_WIDE]

    at, to, _ = word_spans(buf, offsets)
    line = np.searchsorted(starts, at, "right") - 1
    words = np.bincount(line, minlength=len(rows))
    hashes = span_hashes(buf, at, to)
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1]))[: len(line)]
    doubled = np.bincount(line[again], minlength=len(rows))
    _, one = np.unique(mix(hashes + line.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    distinct = np.bincount(line[one], minlength=len(rows))
    filled = np.flatnonzero(length > 0)
    content = mix(
        span_hashes(buf, starts[filled], ends[filled]) + rows[filled].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    )
    _, same, times = np.unique(content, return_inverse=True, return_counts=True)
    repeated = np.zeros(len(rows))
    repeated[filled] = times[same] > 1

    own = np.column_stack([
        np.log1p(length) / 8, share[_UPPER] / np.maximum(letters, 1e-3), share[_DIGIT], share[_SYMBOL] * 4, share[_PLAIN],
        np.minimum(
            length / np.maximum(words, 1), 40
        ) / 10, distinct / np.maximum(words, 1), np.log1p(words - distinct) / 4,
        repeated, length == 0, doubled / np.maximum(words, 1), share[_SYMBOL] > 0, share[_UPPER] > 0.5 * letters,
    ])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:] = own[:-1] * (rows[1:] == rows[:-1])[:, None]
    after[:-1] = own[1:] * (rows[1:] == rows[:-1])[:, None]
    return np.column_stack([own, before, after, np.ones(len(rows))]), length, rows


def running_products(steps: np.ndarray) -> np.ndarray:
    """For each of the 2 x 2 matrices ``steps`` the row vector ``(1, 0) @ steps[0] @ ... @ steps[i]``, scaled to sum 1.

    The matrices are cut into stretches that are gone through side by side: first for the product of each stretch, then,
    once those give the vector that enters each stretch, for the results.  So a million steps take some thousand rounds.
    """
    n = len(steps)
    size = int(np.ceil(np.sqrt(n)))
    count = -(-n // size)
    padded = np.concatenate([steps, np.broadcast_to(np.eye(2), (count * size - n, 2, 2))]).reshape(count, size, 2, 2)
    padded = np.ascontiguousarray(padded.transpose(1, 0, 2, 3))
    product = padded[0]
    for step in padded[1:]:
        product = product @ step
        product /= product.sum(axis=(1, 2), keepdims=True)
    enters = np.zeros((count, 2))
    enters[0, 0] = 1
    for i in range(count - 1):
        x = enters[i] @ product[i]
        enters[i + 1] = x / x.sum()
    found = np.empty((size, count, 2))
    now = enters[:, None, :]
    for i, step in enumerate(padded):
        now = now @ step
        now = now / now.sum(axis=2, keepdims=True)
        found[i] = now[:, 0]
    return found.transpose(1, 0, 2).reshape(-1, 2)[:n]


def chain_marginals(
    score: np.ndarray, rows: np.ndarray, steps: np.ndarray, weight: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once: P(good) of every line, and expected counts of neighbouring labels.

    ``score`` is the log odds that a line gives by itself, ``rows`` the chain of each line (in order) and ``steps`` the
    2 x 2 log weights of one label after another.  The counts are weighted by the lines' ``weight``, if given.
    """
    if not len(rows):
        return np.zeros(0), np.zeros((2, 2))
    first = np.append(True, rows[1:] != rows[:-1])
    half = np.clip(score, -40, 40)[:, None] / 2
    node, step = np.exp(np.hstack([-half, half])), np.exp(steps)
    # A matrix with equal rows forgets what came before, which starts a new chain.
    onward = np.where(first[:, None, None], 1.0, step) * node[:, None, :]
    forward = running_products(onward)
    back = np.where(first[:, None, None], 1.0, onward).transpose(0, 2, 1)[1:]
    backward = running_products(np.concatenate([np.ones((1, 2, 2)), back[::-1]]))[::-1]
    at = np.flatnonzero(~first)
    joint = forward[at - 1][:, :, None] * step * (node[at] * backward[at])[:, None, :]
    joint /= joint.sum(axis=(1, 2), keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), np.tensordot(np.ones(len(at)) if weight is None else weight[at], joint, 1)


@dataclass
class QualityModel:
    weights: np.ndarray
    steps: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Quality of each text, from 0 to 1."""
        features, length, rows = line_features(texts)
        good, _ = chain_marginals(features @ self.weights, rows, self.steps)
        weight = np.maximum(length, 1)
        total = np.bincount(rows, weight * good, len(texts)) / np.maximum(np.bincount(rows, weight, len(texts)), 1)
        return np.clip(total, 0, 1)


def sample_labels(labels: DataFrame, max_rows: int = 4000) -> DataFrame:
    """At most ``max_rows`` rows of ``labels`` (``doc_id``), those with the least hashes, small enough to broadcast."""
    return F.broadcast(labels.filter("doc_id is not null").orderBy(F.xxhash64("doc_id")).limit(max_rows))


def fit(
    labelled: DataFrame, max_texts: int = 4000, max_lines: int = 250, rounds: int = 200, shrink: float = 1e-4
) -> QualityModel:
    """Fit the field to ``labelled`` (``text, label``), where every line of a text carries the text's label, 0 or 1.

    The fit uses at most ``max_texts`` texts of at most ``max_lines`` lines, those with the smallest hashes.  Rows with a
    null label are ignored; a null text is an empty one.
    """
    sample = labelled.filter("label in (0, 1)").select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int")
    ).filter(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) < F.lit(max_lines))
    sample = sample.withColumn("order", F.xxhash64("text")).orderBy("order", "label").limit(max_texts)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x, _, rows = line_features(batch.column("text"))
            cuts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])) if len(rows) else []
            packed = [part.astype(np.float32).tobytes() for part in np.split(x, cuts[1:])]
            yield pa.record_batch([batch.column("label"), pa.array(packed, pa.binary())], ["label", "lines"])

    found = sorted(map(tuple, sample.select("text", "label").mapInArrow(features, "label int, lines binary").collect()))
    width = 40
    if not found:
        return QualityModel(np.zeros(width), np.zeros((2, 2)))
    parts = [np.frombuffer(lines, np.float32).reshape(-1, width) for _, lines in found]
    x, sizes = np.vstack(parts).astype(float), [len(p) for p in parts]
    rows, labels = np.repeat(np.arange(len(parts)), sizes), np.repeat([label for label, _ in found], sizes)
    together = rows[1:] == rows[:-1]
    # Both labels count alike, however rare one of them is.
    share = np.bincount([label for label, _ in found], minlength=2) / len(found)
    weight = 0.5 / np.maximum(share, 1e-9)[labels]
    seen = np.array(
        [[weight[1:][(labels[1:] == b) & together & (labels[:-1] == a)].sum() for b in (0, 1)] for a in (0, 1)]
    )
    params, mean, square = np.zeros(width + 4), np.zeros(width + 4), np.zeros(width + 4)
    for i in range(1, rounds + 1):
        good, pairs = chain_marginals(x @ params[:width], rows, params[width:].reshape(2, 2), weight)
        slope = np.concatenate([x.T @ (weight * (labels - good)), (seen - pairs).ravel()]) / len(rows) - shrink * params
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        params += 0.1 * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return QualityModel(params[:width], params[width:].reshape(2, 2))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score double`` (0 to 1, higher is better) to ``docs``, which has a column ``text``.

    A null or empty text is scored as one empty line.  A column ``score`` of ``docs`` is replaced.
    """
    kept = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.record_batch(
                [*batch.columns, pa.array(model.score(batch.column("text")))], [*batch.schema.names, "score"]
            )

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("score", DoubleType())]))

"""Language identification by the nearest centroid of letter n-gram vectors.

A text becomes a vector of its letter pairs and triples, hashed to a fixed number of places and weighted by TF-IDF.  The
labelled texts of each language are clustered into several centroids.  A text takes the language of the centroid with
the largest cosine; one that lies farther from it than that language's own texts ever do is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkrank.llm.words import slices

PLACES = 4096
# Texts whose counts are held at once, 32 KB for each.
MAX_ROWS = 500
UNKNOWN = "und"
_letters: np.ndarray | None = None


def _letter_codes() -> np.ndarray:
    """For every code point the lower-case letter's code, or 0 if it is no letter."""
    global _letters
    if _letters is None:
        _letters = np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)], np.uint32)
    return _letters


def ngram_counts(texts: list[str | None]) -> np.ndarray:
    """Counts of letter pairs and triples per text, word edges included; a text without a letter has none."""
    sizes = [len(t or "") + 1 for t in texts]
    joined = "\n" + "\n".join(t or "" for t in texts) + "\n\n"
    codes = _letter_codes()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    first, second, third = codes[:-2], codes[1:-1], codes[2:]
    row = np.repeat(np.arange(len(texts)), sizes) * PLACES
    row = np.append(row, row[-1])[: len(second)] if texts else row
    pairs = np.flatnonzero(second)
    triples = pairs[(first[pairs] > 0) | (third[pairs] > 0)]
    multiply = np.uint32(0x9E3779B1)
    place = (second[pairs] * np.uint32(0x85EBCA6B) + third[pairs] + np.uint32(7)) * multiply >> np.uint32(20)
    counts = np.bincount(row[pairs] + place, minlength=len(texts) * PLACES)
    place = first[triples] * np.uint32(0xC2B2AE35) + second[triples] * np.uint32(0x27D4EB2F) + third[triples]
    counts += np.bincount(row[triples] + ((place * multiply) >> np.uint32(20)), minlength=len(texts) * PLACES)
    return counts.reshape(len(texts), PLACES)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    languages: list[str]
    #: Number in ``languages`` and least accepted cosine of each centroid.
    language: np.ndarray
    floor: np.ndarray
    centroids: np.ndarray
    idf: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts.astype(np.float32)) * self.idf)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine to its nearest centroid (0 to 1) and whether the text is rejected."""
        counts = ngram_counts(texts)
        known = counts.any(axis=1)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), ~known
        cosines = self.vectors(counts) @ self.centroids.T
        nearest = cosines.argmax(axis=1)
        score = np.clip(cosines[np.arange(len(texts)), nearest], 0, 1).astype(float) * known
        names = [self.languages[self.language[n]] if k else UNKNOWN for n, k in zip(nearest, known)]
        return names, score, ~known | (score < self.floor[nearest])


def _cluster(x: np.ndarray, clusters: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means from starts that lie far apart; returns the cluster of each row."""
    centroids = _unit(x.mean(axis=0, keepdims=True))
    while len(centroids) < min(clusters, len(x)):
        far = (x @ centroids.T).max(axis=1).argmin()
        centroids = np.vstack([centroids, x[far]])
    for _ in range(rounds):
        nearest = (x @ centroids.T).argmax(axis=1)
        centroids = np.vstack(
            [x[nearest == k].mean(axis=0) if (nearest == k).any() else c for k, c in enumerate(centroids)]
        )
        centroids = _unit(centroids)
    return (x @ centroids.T).argmax(axis=1)


def fit(labelled: DataFrame, max_texts: int = 2000, clusters: int = 4, slack: float = 0.5) -> LanguageModel:
    """Fit centroids to ``labelled`` (``text, lang``).

    Rows with a null text or label are ignored; if no others hold a letter, the model knows no language.  The
    fit uses a sample of at most ``max_texts`` texts, the same share of it for each language (all texts of rarer ones),
    chosen by a hash of the text.  A centroid accepts texts down to ``slack`` times the lowest cosine that the sample of
    its language shows.
    """
    rows = labelled.filter("text is not null and lang is not null").select("text", "lang")
    sizes = {
        r["lang"]: r["count"] for r in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_texts).collect()
    }
    if not sizes:
        return LanguageModel([], *[np.zeros(0)] * 4)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, max_texts / len(sizes) / n))])
    sample = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", max_rows=MAX_ROWS):
            counts = np.minimum(ngram_counts(batch.column("text").to_pylist()), 65535).astype("<u2")
            yield pa.record_batch(
                [batch.column("lang").cast(pa.string()), pa.array([c.tobytes() for c in counts], pa.binary())],
                ["lang", "counts"],
            )

    found = sorted(map(tuple, sample.limit(max_texts).mapInArrow(count, "lang string, counts binary").collect()))
    counts = np.frombuffer(b"".join(c for _, c in found), "<u2").reshape(-1, PLACES)
    lettered = counts.any(axis=1)
    counts, labels = counts[lettered], np.array([lang for lang, _ in found], object)[lettered]
    model = LanguageModel(
        sorted(set(labels)),
        *[np.zeros(0)] * 3,
        np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1,
    )
    vectors = model.vectors(counts)
    language, floor, centroids = [], [], []
    for i, lang in enumerate(model.languages):
        own = vectors[labels == lang]
        nearest = _cluster(own, clusters)
        for k in np.unique(nearest):
            language.append(i)
            centroids.append(_unit(own[nearest == k].mean(axis=0, keepdims=True))[0])
        cosines = (own @ np.vstack(centroids[-len(np.unique(nearest)) :]).T).max(axis=1)
        floor += [slack * cosines.min()] * len(np.unique(nearest))
    model.language, model.floor, model.centroids = np.array(language, int), np.array(floor), np.vstack(
        centroids or [model.idf[:0]]
    )
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred string, score double, rejected boolean`` to ``docs``, which has a column ``text``.

    ``score`` is the cosine to the nearest centroid, from 0 to 1.  A null text, or one without a letter, is ``und`` with
    score 0 and rejected.  If the model knows no language, texts with a letter are ``und`` with score 0 too, but not
    rejected.  Equal texts get equal results.  Columns of ``docs`` with the new names are replaced.
    """
    added = {"lang_pred": "string", "score": "double", "rejected": "boolean"}
    kept = docs.drop(*added)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", max_rows=MAX_ROWS):
            lang, score, rejected = shared.value.predict(batch.column("text").to_pylist())
            columns = [*batch.columns, pa.array(lang, pa.string()), pa.array(score), pa.array(rejected)]
            yield pa.record_batch(columns, [*batch.schema.names, *added])

    schema = StructType([*kept.schema.fields, *StructType.fromDDL(", ".join(map(" ".join, added.items()))).fields])
    return kept.mapInArrow(run, schema)

"""The operators applied to whole tables: each function takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import (
    boilerplate,
    inner_products,
    language,
    packing,
    passages,
    pieces,
    quality,
    secrets,
    shingle_join,
    vector_links,
    whitening,
)
from linkrank.sources.tables import load_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder named by the environment variable ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _part(parts: int) -> Column:
    """Which of ``parts`` even parts of the documents a row belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def segmented_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four best segmentations of every document into vocabulary pieces, and whether the best decodes to its text."""
    vocabulary = tokenizer_file("piece_bpe_32k.model")
    found = pieces.decode(pieces.encode(load_table(spark, tables_dir, "documents"), vocabulary), vocabulary)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return found.select("doc_id", F.size("ids").alias("n_pieces"), "score", "ids", "others", same.alias("round_trip"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled three quarters that are not held out."""
    docs = load_table(spark, tables_dir, "documents")
    held_out = F.coalesce(_part(4) == 2, F.lit(False))
    model = language.fit(docs.filter(_part(4) != 2))
    found = language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def largest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth vector its ten largest inner products, with components as whole 1024ths."""
    vectors = load_table(spark, tables_dir, "embeddings")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    finite = inner_products.is_whole(F.col("embedding"))
    found = inner_products.top_products(
        vectors.filter(finite).select("vec_id", whole.alias("vector")), F.col("vec_id") % 100 == 0
    )
    return found.withColumn("score", F.col("score").cast("long"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts and a digest of the pattern matches, and all spans as text."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.fit_to_corpus(docs))
    kinds = F.transform("spans", lambda s: s["kind"])
    count = [
        (F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
        for i, kind in enumerate(secrets.PATTERNS)
    ]
    by_pattern = secrets.write_spans(F.filter("spans", lambda s: s["kind"] < len(secrets.PATTERNS)))
    spans = secrets.write_spans(F.col("spans"))
    return found.select("doc_id", *count, F.sha2(by_pattern, 256).alias("base_sha256"), spans.alias("spans"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources share, except where a line appears first."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return boilerplate.remove_shared_lines(docs)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labelled four fifths that are not held out."""
    docs = load_table(spark, tables_dir, "documents")
    labels = load_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    held_out = F.coalesce(_part(5) == 0, F.lit(False))
    model = quality.fit(
        docs.select("doc_id", "text").join(quality.sample_labels(labels.filter(_part(5) != 0)), "doc_id")
    )
    found = quality.score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding among those of its label with a cosine of 0.98 or more."""
    return vector_links.link_vectors(load_table(spark, tables_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every document among those that share three quarters of their five-word shingles."""
    return shingle_join.near_duplicates(load_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages of 13 or more words that an earlier one holds: counts and a digest of the rest."""
    kept = passages.remove_repeated_passages(load_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 128 to 1024 tokens: one row per piece, with a checksum of its ids."""
    pieces = packing.pack_documents(load_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "context", "step_group",
    )


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight leading whitened components of every embedding, whose components count as whole 1024ths.

    ``deviation`` is null where a long cannot hold it, which takes more than some ten million vectors.
    """
    found = whitening.whiten(load_table(spark, tables_dir, "embeddings"), components=8, scale=1024.0, shift=100_000)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))

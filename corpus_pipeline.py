"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables_dir)`` and works on all that its predecessor
kept; all but the last return the columns of ``documents`` (``doc_id, text, lang, source, n_chars``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import boilerplate, language, packing, secrets, shingle_join
from linkrank.llm.queries import tokenizer_file
from linkrank.operators.checkpoint import new_work_dir, reliable_checkpoint
from linkrank.operators.order import small_side
from linkrank.sources.tables import load_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _counted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, and those unlike every language that the labelled documents show.

    If no document is labelled, all with a letter are kept.
    """
    return language.identify(docs.select(COLUMNS), language.fit(docs)).filter("not rejected").select(COLUMNS)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that many sources share from all documents but the first, and documents that consist of them."""
    found = boilerplate.remove_shared_lines(docs.select(COLUMNS))
    return _counted(found.filter(F.col("text").isNull() | (F.col("lines_removed") == 0) | F.col("text").rlike(r"\S")))


def _with_keys(docs: DataFrame) -> DataFrame:
    """Add ``_key``: the id, or a hash above all usual ids for rows whose id is null or not their own."""
    repeated = docs.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1")
    repeated = reliable_checkpoint(repeated.select("doc_id", F.lit(True).alias("_repeated")))
    hashed = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    own = F.col("doc_id").isNotNull() & F.col("_repeated").isNull()
    return (
        docs.join(small_side(repeated), "doc_id", "left")
        .withColumn("_key", F.when(own, F.col("doc_id")).otherwise(hashed))
        .drop("_repeated")
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id, and one of repeated rows.

    Documents whose id is null or stands on several rows are told apart by their text.
    """
    keyed = _with_keys(docs.select(COLUMNS))
    groups = shingle_join.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    copies = groups.filter("doc_id != component_id").select(F.col("doc_id").alias("_key"))
    return keyed.join(copies, "_key", "left_anti").dropDuplicates(["_key"]).select(COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put a mark in place of every secret."""
    table = secrets.fit_to_corpus(docs)
    return _counted(secrets.mask_secrets(secrets.find_secrets(docs.select(COLUMNS), table)))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences: one row per piece, with its ids."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate lines", remove_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's rows are written to the session's checkpoint folder."""
    folder = new_work_dir(spark, "corpus")
    docs = load_table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

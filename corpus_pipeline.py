"""Prepare the text corpus for training: from stored documents to packed token sequences.

Each stage works on all that the stage before it kept and is stored before the
next one starts, so a stage that fails can be repeated from stored data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.common import sent_if_few
from eventlake.llm.languages import identify_languages, train_text_model
from eventlake.llm.line_dedup import remove_repeated_lines
from eventlake.llm.mixing import training_order
from eventlake.llm.near_duplicates import near_duplicates
from eventlake.llm.packing import pack_pieces, token_pieces
from eventlake.session import scratch_path
from eventlake.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in none of the corpus's languages.

    These are also the documents whose text is null, empty or without letters.
    Rows that share an id are judged one by one, each by its own text.
    """
    keyed = docs.withColumn("key", F.struct(F.col("doc_id"), F.sha2(F.coalesce("text", F.lit("")), 256)))
    found = identify_languages(
        keyed, *train_text_model(docs), id_column="key", declared=F.col("lang"), host=F.col("source")
    )
    rejected = sent_if_few(found.where("not kept").select("key").distinct())
    return keyed.join(rejected, "key", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier one, and documents of which no word is left.

    Documents come in order of their ids; null and empty texts go, as they hold no word.
    """
    cleaned = remove_repeated_lines(docs, percent=80)
    return cleaned.where(F.col("text").rlike("[^\\x20\\x09-\\x0D]")).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles.

    It is the one with the smallest id.  Documents without words or without an id stay.
    """
    groups = near_duplicates(docs, width=5, percent=80)
    copies = sent_if_few(groups.where("not kept").select("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights, in training order.

    A null source is one of its own; texts without words are left out.
    """
    return training_order(docs, weights=(5, 2, 1), share=1.5, most=2.0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 2,048 tokens.

    Long documents are cut, none is shortened; a null text is its end mark alone.
    """
    pieces = token_pieces(docs, capacity=2048, end_id=0)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; returns the placed pieces."""
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

"""Ready-made corpus jobs over stored tables: each takes a session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.divergence import source_divergence
from eventlake.llm.importance import resample_to_target
from eventlake.llm.languages import identify_languages, train_text_model
from eventlake.llm.line_dedup import remove_repeated_lines
from eventlake.llm.mixing import mix_sources
from eventlake.llm.near_duplicates import near_duplicates
from eventlake.llm.packing import pack_pieces, token_pieces
from eventlake.llm.personal_data import KINDS, find_personal_data, of_kind
from eventlake.llm.search import search_top_k
from eventlake.llm.token_counts import count_tokens
from eventlake.llm.vectors import near_duplicate_vectors
from eventlake.llm.web_text import extract_main_text
from eventlake.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents that share at least 80 % of their four-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), width=4, percent=80)


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Link and group all stored vectors with a cosine of at least 0.9."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"), threshold=0.9)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The share of every document in a mix of one and a half times the corpus, in order of first use.

    Documents that the mix does not use come first.
    """
    mixed = mix_sources(read_table(spark, root, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)
    return mixed.withColumn("position", F.array_min("positions")).orderBy("position", "doc_id")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place all documents, as tokens, in sequences of 2,048; each piece's ids are given as their CRC-32."""
    pieces = token_pieces(read_table(spark, root, "documents"), capacity=2048, end_id=0)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048)


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored web page and its length in code points."""
    texts = extract_main_text(read_table(spark, root, "pages"), "html", ["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under the 32,000-piece vocabulary."""
    return count_tokens(read_table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best BM25 matches, among all documents, of each document whose id is a multiple of 50."""
    docs = read_table(spark, root, "documents")
    return search_top_k(docs, docs.where("doc_id % 50 = 0"), k=10)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one."""
    return remove_repeated_lines(read_table(spark, root, "documents"), percent=80)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from its text, its declared language and its source."""
    docs = read_table(spark, root, "documents")
    return identify_languages(docs, *train_text_model(docs), declared=F.col("lang"), host=F.col("source"))


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every web page, from its words, its markup, its address, its host's suffix and its host."""
    pages = read_table(spark, root, "pages")
    words = F.regexp_replace("html", "(?is)<(script|style)\\b.*?</\\1>|<[^>]*>", " ")
    pages = pages.select("page_id", "url", "html", words.alias("text"))
    return identify_languages(
        pages,
        *train_text_model(read_table(spark, root, "documents")),
        id_column="page_id",
        declared=F.regexp_extract("html", "(?i)<html[^>]*\\slang\\s*=\\s*[\"']?([\\w-]+)", 1),
        address=F.regexp_extract("url", "(?i)^\\w+://[^/?#]*/([a-z]{2})(?:[-_][a-z]{2})?(?:[/?#]|$)", 1),
        suffix=F.regexp_extract("url", "(?i)^\\w+://[^/:?#]*\\.([a-z]{2,})(?:[/:?#]|$)", 1),
        host=F.regexp_extract("url", "(?i)^\\w+://(?:www\\.|m\\.)?([^/:?#]+)", 1),
    )


def source_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    """How far the wording of every source is from the other sources of its language, and by which terms."""
    return source_divergence(read_table(spark, root, "documents"), least_texts=10, top=10)


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark passages, and the tenth of the documents drawn by it."""
    docs, target = (read_table(spark, root, name) for name in ("documents", "benchmark"))
    return resample_to_target(docs, target, width=1, buckets=10_000, percent=10, least_words=20, seed=2024)


def documents_with_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the number of spans in plain formats, their digest and all spans found."""

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda c: F.concat_ws(":", c["kind"], c["start"], c["end"])), ",")

    found = find_personal_data(read_table(spark, root, "documents"))
    counts = [F.size(of_kind("fixed", kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written("fixed"), 256).alias("base_sha256"), written("spans").alias("spans"))

"""The corpus operators applied to whole tables: job(spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.exact_duplicates import add_to_index, open_index
from tallyline.llm.lexical_search import rank_documents
from tallyline.llm.near_duplicates import near_duplicate_groups
from tallyline.llm.page_text import extract_text
from tallyline.llm.pieces import decode_ids, encode_texts
from tallyline.llm.repeated_passages import remove_repeated_passages
from tallyline.llm.site_quality import score_quality
from tallyline.llm.source_mix import mix_sources
from tallyline.llm.top_matches import top_matches
from tallyline.llm.toxicity import fit_toxicity, score_toxicity
from tallyline.llm.url_filter import Rule, judge_urls
from tallyline.llm.web_archive import page_payloads, read_archive, write_archive
from tallyline.session import run_dir
from tallyline.sources.tables import read_table

# Share of documents whose labels no classifier sees: those with this remainder of crc32(id) by 4.
HELD_OUT_REMAINDER = 2
TOXIC_FROM = 0.3
GOOD_FROM = 0.5

URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def held_out(column: str = "doc_id"):
    return F.crc32(F.col(column).cast("string")) % 4 == HELD_OUT_REMAINDER


def piece_model_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return top_matches(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which row stays of each group of equal texts, with an index that starts empty."""
    index = open_index(spark, run_dir(spark, "digest-index"))
    return add_to_index(read_table(spark, tables_dir, "documents"), index)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all sources takes of each document, and where its copies go."""
    return mix_sources(read_table(spark, tables_dir, "documents")).drop("source")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule that decides each page's url, and whether the page is allowed."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    texts = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(texts, piece_model_path()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        "ids",
    )
    decoded = decode_ids(encoded, piece_model_path())
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to; its smallest id is kept."""
    found = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages that an earlier document has too."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents")).drop("removed")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, read_table(spark, tables_dir, "labels"), ~held_out())
    scored = score_toxicity(documents, model).withColumnRenamed("toxicity", "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from its text, its source and its language there."""
    scored = score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), ~held_out())
    return scored.select("*", held_out().alias("held_out"), (F.col("quality") >= GOOD_FROM).alias("kept"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload and record type of every web page, as read back from web archives of them."""
    path = run_dir(spark, "web-archive")
    write_archive(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"), path)
    return page_payloads(read_archive(spark, path))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to find leaked ones."""
    items = read_table(spark, tables_dir, "benchmark").select("item_id", "text")
    return rank_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"), items, k=20)

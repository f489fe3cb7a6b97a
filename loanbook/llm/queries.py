"""Each operator applied to a whole table: every function takes ``(spark, source_dir)``.

The tokenizer files lie in the folder that the environment variable TOKENIZER_DIR names, on every
machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loanbook.llm import id_files, jaccard_join, licences, line_templates, link_graph, mixing, nearest, packing, quality, token_counts, warc, whitening
from loanbook.llm.scratch import new_folder, saved

SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 512
REVISIT_BYTES = 1000
MIX_BLOCK_BYTES = 256 << 10
#: Hosts and paths that are allowed or blocked whatever links to them.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def byte_bpe_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, source_dir, "documents"), byte_bpe_file(), SEQUENCE_TOKENS)


def token_id_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as binary id files, then list every document as read back from them."""
    listing = id_files.write_ids(_table(spark, source_dir, "documents"), byte_bpe_file(), new_folder(spark, "token-ids"))
    return id_files.read_ids(spark, listing)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which ones exceed a context of 512 tokens."""
    return token_counts.token_counts(_table(spark, source_dir, "documents"), byte_bpe_file(), TOKEN_LIMIT)


def warc_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages as WARC archives, normalise them to one gzip member per record, read them back."""
    pages = _table(spark, source_dir, "pages")
    crawled = saved(warc.write_archives(pages, new_folder(spark, "crawl"), date="2025-01-01T00:00:00Z", min_bytes=REVISIT_BYTES), "crawl-list")
    archives = saved(warc.normalise(crawled, new_folder(spark, "warc")), "warc-list")
    return warc.read_pages(spark, archives)


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every licence that a document names or quotes."""
    return licences.recognise_licences(_table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The slot of every document in a corpus that interleaves all sources by tempered weights."""
    return mixing.interleave(_table(spark, source_dir, "documents"), MIX_BLOCK_BYTES).select("doc_id", "source", "slot")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, source_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts, probability and verdict of every document."""
    return quality.score_documents(_table(spark, source_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(_table(spark, source_dir, "documents").select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return jaccard_join.near_duplicates(_table(spark, source_dir, "documents"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether every page's url passes, by rules or by the links between hosts."""
    return link_graph.judge_urls(_table(spark, source_dir, "pages"), URL_RULES).drop("trust", "distrust")


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector on the eight components of largest variance, each scaled to unit variance."""
    return whitening.whiten(_table(spark, source_dir, "embeddings"), components=8)

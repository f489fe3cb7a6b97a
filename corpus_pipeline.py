"""From raw documents to packed training sequences.

``run`` applies the stages in order.  Each takes ``(spark, docs, source_dir)``, works on all rows that the stage
before it kept, and returns a table that is written and read again before the next stage.  All but the last return the
columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import jaccard_join, line_templates, mixing, packing, quality, queries
from loanbook.llm.scratch import saved

#: Slots of the mix that are packed together, about 4 MB of text or 500 sequences.
WINDOW_SLOTS = 16


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that are probably good by the votes of all quality rules."""
    return quality.keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take lines out of the texts that recur across documents; every document stays."""
    clean = line_templates.drop_recurring_lines(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates.

    Rows that share a doc_id stay or go together.
    """
    groups = jaccard_join.near_duplicates(docs)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Put the documents in an order that holds all sources in their target weights throughout."""
    return mixing.in_mixed_order(docs, queries.MIX_BLOCK_BYTES).select("doc.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens, numbered in the order of the mix.

    Each piece of a long document has a slot of its own, so the sources hold their weights over the sequences too.
    """
    placed, phases = mixing.place(docs.select("doc_id", "text", "source"), queries.MIX_BLOCK_BYTES)
    pieces = packing.cut_into_pieces(placed.select("doc.doc_id", "doc.text", "source", "_from", "_size"), queries.byte_bpe_file(), queries.SEQUENCE_TOKENS, keep=("source", "_from", "_size"))
    byte = F.col("_from") + F.floor(F.col("share_before") * F.col("_size"))
    mixed = mixing.with_slot(pieces, phases, queries.MIX_BLOCK_BYTES, byte).drop("source", "_from", "_size", "share_before")
    return packing.pack_in_order(mixed, queries.SEQUENCE_TOKENS, WINDOW_SLOTS)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_duplicates),
    ("source mix", source_mix),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs

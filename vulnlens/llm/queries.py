"""Entry points of the corpus operators: each applies one of them to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlens.llm.decontamination import judge_contamination
from vulnlens.llm.main_text import extract_main_text
from vulnlens.llm.near_duplicates import near_duplicate_classes
from vulnlens.llm.packing import pack_documents
from vulnlens.llm.quality import judge_quality
from vulnlens.llm.quality_classifier import score_quality
from vulnlens.llm.secret_scan import scan_secrets
from vulnlens.llm.tables import read_table
from vulnlens.llm.tokens import token_digests, write_token_files
from vulnlens.llm.urls import judge_urls
from vulnlens.llm.web_archive import read_archives, write_archives


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents`` by the co-trained classifier, fitted to a sample of the ``labels``."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all ``documents``, write them as addressable token files, and digest each document from the files."""
    return token_digests(write_token_files(read_table(spark, tables_dir, "documents")))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all ``documents`` by text statistics and by lines that other documents of their source repeat."""
    return judge_quality(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of all ``pages``."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all ``pages``, repeated ones as revisits, and list the records from the archives."""
    return read_archives(write_archives(read_table(spark, tables_dir, "pages")))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan all ``documents`` for secrets; a source is an owner, and its texts in one language a repository."""
    return scan_secrets(read_table(spark, tables_dir, "documents"), F.col("source"), F.col("lang"))


def page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the urls of all ``pages``."""
    return judge_urls(read_table(spark, tables_dir, "pages"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark those of all ``documents`` that hold a passage of the ``benchmark``."""
    return judge_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all ``documents`` into near-duplicate components and mark the one of each that stays."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all ``documents`` into training sequences and digest each piece's ids."""
    return pack_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")

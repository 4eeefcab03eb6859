"""Prepare a document corpus for training: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the documents that its predecessor kept. Between stages they
are written as Parquet and read again, so a stage can be rerun alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulnlens.llm.decontamination import drop_contaminated
from vulnlens.llm.mixing import mix_documents
from vulnlens.llm.near_duplicates import keep_one_of_each
from vulnlens.llm.quality import keep_good_documents
from vulnlens.llm.tables import read_table, saved, written_order
from vulnlens.llm.tokens import token_digests, write_token_files


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or consist of boilerplate lines."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as their source's weight asks for, in training order."""
    return mix_documents(docs)


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in the order of the written mix and return a digest of every document in them."""
    return token_digests(write_token_files(docs, order=written_order()))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mix", source_mix),
    ("token output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from ``documents`` to token files."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

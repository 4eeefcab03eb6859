"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlens.session import run_folder

# The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and continue from the written copy.

    Cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    folder = f"{run_folder(df.sparkSession, label)}/{label}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def written_order() -> list[Column]:
    """Sort keys that bring the rows of a table read from Parquet into the order in which Spark wrote them."""
    name = F.col("_metadata.file_name")
    # As a number, since names have more digits from the 100,000th part on.
    return [F.regexp_extract(name, r"^part-([0-9]+)", 1).try_cast("long"), name, F.col("_metadata.row_index")]


def words(text: Column) -> Column:
    """The words of a text as an array; empty for a null or blank text."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+"))

"""Read a landed table with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulnlens import schemas


def landed_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the declared schema of ``name``.

    The schema is never inferred; columns the file lacks (for example an
    optional nested metric key) read as NULL.
    """
    schema = schemas.landed(name)
    # Folders of a partitioned table may name further columns.
    return spark.read.schema(schema).parquet(landed_path(tables_dir, name)).select(*schema.names)

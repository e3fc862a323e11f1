"""Helpers for reading and salting a corpus's Parquet tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from basinflow.sources.tables import table_path

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table's `COLUMNS`, keeping the data types stored in its files."""
    return spark.read.parquet(table_path(data_dir, table_name)).select(
        *COLUMNS[table_name]
    )


def row_salt(df: DataFrame, *columns: str) -> Column:
    """Return a salt that distributes the rows of a hot key and is deterministic across task retries.

    The salt is a hash of `columns`. For rows read directly from Parquet it also includes the file name and row index,
    which distinguishes even exact duplicates.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        df.select(
            salt := xxhash64(*columns, metadata["file_name"], metadata["row_index"])
        )
    except AnalysisException:
        return xxhash64(*columns)
    return salt

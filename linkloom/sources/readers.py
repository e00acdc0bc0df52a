"""Readers that apply an explicit schema to Parquet tables and delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from linkloom.functions.hashing import set_fingerprint
from linkloom.functions.numeric import is_positive_finite
from linkloom.functions.parsing import parse_fields, split_fields
from linkloom.sources import folders, schemas
from linkloom.sources.scratch import scratch_path
from linkloom.sources.versions import latest_version_path
from linkloom.sources.writers import write_lines


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of ``table_name`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a standard table from ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def export_table_as_text(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Export a table of lines as text files and return the output directory."""
    path = scratch_path(spark, table_name)
    write_lines(load_table(spark, data_dir, table_name), path)
    return path


def read_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read typed rows from Parquet, TSV or the latest version of a merged table."""
    path = _current(spark, path)
    if folders.is_parquet(spark, path):
        return spark.read.schema(schema).parquet(path)
    return read_delimited(spark, path, schema)


def read_edges(spark: SparkSession, path: str, weighted: bool = False) -> DataFrame:
    """Read an edge list. If ``weighted``, keep only edges whose third field is a positive, finite ``weight``."""
    if not weighted:
        return read_records(spark, path, schemas.EDGES)
    return read_records(spark, path, schemas.WEIGHTED_EDGES).where(
        is_positive_finite(col("weight"))
    )


def read_delimited(
    spark: SparkSession, path: str, schema: str, delimiter: str = "\t"
) -> DataFrame:
    """Parse unquoted delimited text into one typed row per line.

    Empty, missing and malformed fields become null, and extra fields are ignored. Lines are
    split manually because Spark's CSV reader would drop those whose fields are all empty.
    """
    fields_df = spark.read.text(path).select(
        split_fields("value", delimiter).alias("fields")
    )
    return fields_df.select(parse_fields("fields", schema, non_finite=True))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_no`` and ``line_text`` from text files or a Parquet table of lines.

    For text files, ``line_no`` is a struct of file path, split offset and position. It sorts in
    input order without an extra pass to number the lines.
    """
    if folders.is_parquet(spark, path):
        return spark.read.schema(schemas.LINES).parquet(path)
    position = monotonically_increasing_id().alias("position")
    line_no = struct("_metadata.file_path", "_metadata.file_block_start", position)
    return (
        spark.read.schema("line_text string")
        .text(path)
        .select(line_no.alias("line_no"), "line_text")
    )


def input_fingerprint(spark: SparkSession, path: str) -> list[int]:
    """Hash input file paths, sizes and modification times to detect changes without reading file contents."""
    files_df = spark.read.format("binaryFile").load(
        _current(spark, path), recursiveFileLookup=True
    )
    return list(
        files_df.agg(
            set_fingerprint(struct("path", "length", "modificationTime"))
        ).first()[0]
    )


def _current(spark: SparkSession, path: str) -> str:
    return latest_version_path(spark, path) or path

"""Writers for Parquet tables and delimited text.

Writers overwrite previous output at the target path and raise an error if it contains anything else.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count, lit

from linkloom.functions.formatting import format_line
from linkloom.session import enable_shuffle_cleanup
from linkloom.sources import folders


def write_parquet(
    frame: DataFrame, path: str, partition_by: str | None = None, claim: bool = True
) -> None:
    """Write ``frame`` as Parquet. ``claim`` adds an ownership marker, which write-once paths do not need."""
    writer = _create_writer(frame, path, claim).option(
        "partitionOverwriteMode", "static"
    )
    with enable_shuffle_cleanup(frame.sparkSession):
        writer.parquet(path, partitionBy=partition_by)


def write_lines(frame: DataFrame, path: str, line: Column | str = "line_text") -> int:
    """Write one UTF-8 line per row, in the order of ``frame``; return the number of lines."""
    observation = Observation()
    lines = frame.select(line).observe(observation, count("*").alias("lines"))
    _create_writer(lines, path).text(path)
    return observation.get["lines"]


def write_delimited(
    frame: DataFrame,
    path: str,
    fields: Sequence[str] | None = None,
    delimiter: str = "\t",
) -> int:
    """Write ``fields`` (by default all) as delimited text; return the number of lines."""
    return write_lines(frame, path, format_line(frame.schema, fields, delimiter))


def write_value(spark: SparkSession, value: float | None, path: str) -> None:
    """Write a single number as one line of text in the directory ``path``."""
    write_delimited(
        spark.range(1, numPartitions=1).select(lit(value).alias("value")), path
    )


def _create_writer(frame: DataFrame, path: str, claim: bool = True) -> DataFrameWriter:
    fs, hadoop_path = folders.resolve_hadoop_path(frame.sparkSession, path)
    # The _SUCCESS marker distinguishes complete from partial output, so enable it regardless of the cluster default.
    writer = frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    is_new = not fs.exists(hadoop_path)
    if not (is_new or folders.is_replaceable(frame.sparkSession, path)):
        raise FileExistsError(
            f"{path} holds something other than the output of an earlier run"
        )
    if claim:
        folders.write_ownership_marker(frame.sparkSession, path)
    if is_new:
        return writer
    output_uri = fs.makeQualified(hadoop_path).toUri()
    for input_uri in map(urlsplit, frame.inputFiles()):
        same_filesystem = input_uri.netloc == (output_uri.getAuthority() or "")
        if same_filesystem and unquote(input_uri.path).startswith(
            f"{output_uri.getPath()}/"
        ):
            raise ValueError(
                f"{path} cannot be replaced by a result that is read from it"
            )
    return writer.mode("overwrite")

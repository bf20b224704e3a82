"""Writing new table versions, partitioned tables and JSON Lines.

Jobs never write over their input. Each run writes into a folder that did
not exist before (see `marquee.session.new_run_dir`); readers switch to the
new folder once the job has succeeded. Re-running a job writes its own new
folder and leaves earlier runs alone.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_version(df: DataFrame, run_dir: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write one table version as Parquet under `run_dir/name.parquet` and read it back.

    Reading back cuts the lineage: later steps start from the written files,
    and a lost executor re-reads them instead of recomputing the job.
    """
    path = os.path.join(run_dir, f"{name}.parquet")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path)


def write_json_lines(lines: DataFrame, run_dir: str, name: str, column: str = "line") -> str:
    """Write one JSON document per line (text files) and return the folder."""
    path = os.path.join(run_dir, name)
    lines.select(column).write.mode("errorifexists").text(path)
    return path


def to_json_text(struct_col) -> F.Column:
    """JSON text of a struct keeping nulls as null and '/' and non-ASCII unescaped.

    Timestamps are written as yyyy-MM-dd HH:mm:ss and dates as yyyy-MM-dd.
    """
    return F.to_json(struct_col, {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
        "dateFormat": "yyyy-MM-dd",
    })


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)


def read_batches(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """What a stream has written to a folder so far; no rows if it has not written any batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)

"""Typed tables from the text dump of a MySQL database.

A dump has one statement per line: `INSERT INTO name VALUES (...),(...);` with many rows each, since line
breaks in text are escaped. Spark therefore reads dump files in splits, however the dump was cut into files, and
built-in expressions take the statements apart. Text stands in single quotes; brackets, commas, semicolons and
quotes in it end nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marquee.sources.sinks import write_version
from marquee.sources.tables import Tables, table_schema

# Possessive repetition: the matcher never goes back, so that very long texts need no deep stack.
_TEXT = r"'[^'\\]*+(?:\\.[^'\\]*+)*+'"
_VALUE = rf"(?:{_TEXT}|[^'(),;\s]++)"
_ROW = rf"\({_VALUE}(?:,{_VALUE})*+\)"
_START = r"^INSERT INTO `([^`]+)` VALUES "
# What else a dump holds: comments, settings, locks and table definitions.
_OTHER = r"^(?:--|/\*|SET |LOCK |UNLOCK |DROP |CREATE |USE |START |COMMIT|  |\)|$)"


def _unescaped(quoted: Column) -> Column:
    """The text of a quoted value. Cut at escaped backslashes, any backslash left begins another escape."""
    def plain(part: Column) -> Column:
        for mark, character in (("n", "\n"), ("r", "\r"), ("0", "\0"), ("t", "\t"), ("Z", "\x1a")):
            part = F.replace(part, F.lit("\\" + mark), F.lit(character))
        return F.replace(part, F.lit("\\"), F.lit(""))

    inside = F.substring(quoted, F.lit(2), F.length(quoted) - 2)
    escaped = F.array_join(F.transform(F.split(inside, r"\\\\"), plain), "\\")
    return F.when(F.contains(inside, F.lit("\\")), escaped).otherwise(inside)


def dump_rows(spark: SparkSession, path: str) -> DataFrame:
    """`table_name` and `fields` (text, or null) of every row in the dump files under `path`.

    Stops with an error at a statement that is cut off or can't be read: the rows found in it, written one after
    another, must give it back.
    """
    lines = spark.read.text(path, lineSep="\n").where(
        F.col("value").startswith("INSERT INTO ") | ~F.col("value").rlike(_OTHER))
    found = lines.select(
        "value", F.regexp_extract("value", _START, 1).alias("table_name"),
        F.regexp_extract_all("value", F.lit(f"(?s){_ROW}"), 0).alias("rows"))
    again = F.concat(F.lit("INSERT INTO `"), "table_name", F.lit("` VALUES "), F.array_join("rows", ","), F.lit(";"))
    whole = F.when((F.col("table_name") != "") & (F.size("rows") > 0) & (F.col("value") == again), F.col("rows")).otherwise(
        F.raise_error(F.concat(F.lit("not a whole INSERT statement: "), F.substring("value", 1, 80))))
    rows = found.select("table_name", F.explode(whole).alias("row"))
    values = F.regexp_extract_all(F.substring("row", 2, (1 << 31) - 1), F.lit(f"(?s){_VALUE}"), 0)
    return rows.select("table_name", F.transform(values, lambda v: F.when(
        v.startswith("'"), _unescaped(v)).when(v != "NULL", v)).alias("fields"))


def restore_dump(spark: SparkSession, path: str, run_dir: str, names: list[str]) -> Tables:
    """Write the named tables of a dump to `run_dir` with their declared columns and types; read them back.

    The dump is taken apart once. A table without rows in the dump is empty. Values that don't fit their type and
    rows with another number of values stop the job, so nothing is lost or changed unnoticed.
    """
    rows = write_version(dump_rows(spark, path), run_dir, "rows", partition_by=["table_name"])
    restored = {}
    for name in names:
        schema = table_schema(name)
        own = rows.where(F.col("table_name") == name)
        fits = F.when(F.size("fields") != len(schema), F.raise_error(F.lit(f"{name}: not {len(schema)} values in a row")))
        typed = own.select(F.coalesce(fits.cast("array<string>"), "fields").alias("fields")).select(
            *[F.col("fields")[i].cast(f.dataType).alias(f.name) for i, f in enumerate(schema)])
        restored[name] = write_version(typed, run_dir, name)
    return Tables.of(spark, restored)


def column_profile(tables: Tables, names: list[str]) -> DataFrame:
    """One row per table and column: row_count, null_count, distinct_count and, for text, characters in all.

    Equal values are counted before they meet, so a value that fills a column is one row of the shuffle.
    """
    spark, values, columns = tables.spark, None, []
    for name in names:
        fields = table_schema(name).fields
        columns += [(name, f.name, f.dataType == StringType()) for f in fields]
        cells = tables[name].select(F.lit(name).alias("table_name"), F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value")) for f in fields
        ])).alias("cell")).select("table_name", "cell.*")
        values = cells if values is None else values.unionAll(cells)
    counted = values.groupBy("table_name", "column_name", "value").agg(F.count("*").alias("n"))
    found = counted.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.count("value").alias("different"), F.sum(F.col("n") * F.length("value")).alias("length"))
    declared = spark.createDataFrame(columns, "table_name string, column_name string, is_text boolean")

    def number(column: str) -> Column:
        return F.coalesce(column, F.lit(0)).cast("bigint")

    return declared.join(found, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", number("rows").alias("row_count"), number("nulls").alias("null_count"),
        number("different").alias("distinct_count"), F.when(F.col("is_text"), number("length")).alias("characters"))

"""Global ranks without funnelling every row through one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import new_run_dir
from marquee.sources.sinks import write_version


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in `order` over the whole DataFrame.

    A window with no partition would move every row into a single task.
    Instead the rows are range-partitioned by the sort keys, sorted within
    each partition and written to the shared folder; a row's position is the
    number of rows in earlier partitions plus its index inside its own. The
    ranges come from a sample that another run would draw differently, so
    counts and positions must both come from the written rows. Only one count
    per partition is gathered, which the partition count bounds. The order
    must be total (end with a unique key) for positions to be stable.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_at", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
    )
    ranged = write_version(ranged, new_run_dir(spark, "positions"), "ranged")
    sizes = sorted(ranged.groupBy("_part").count().collect())
    before = accumulate((size for _, size in sizes), initial=0)
    offsets = spark.createDataFrame([(part, b) for (part, _), b in zip(sizes, before)], "_part int, _before bigint")
    placed = ranged.join(F.broadcast(offsets), "_part")
    return placed.withColumn(name, F.col("_before") + F.col("_at") + 1).drop("_part", "_at", "_before")

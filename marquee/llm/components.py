"""Connected components of a graph of any size, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import new_run_dir
from marquee.sources.sinks import write_version


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of `links` (a bigint, b bigint): the smallest node it can reach, as `component`.

    Two steps alternate until nothing changes: every node hands its larger neighbours to the smallest node
    it knows, then its smaller ones too. The graph shrinks to stars around each component's smallest node
    in few rounds, even for long chains. A round's links are written to the shared folder, so a lost
    executor costs one round at most. Links with a null end or from a node to itself are ignored.
    """
    run = new_run_dir(links.sparkSession, "components")

    def ordered(a, b) -> list:
        return [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]

    def saved(edges: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        edges = write_version(edges.where("a > b").distinct(), run, name)
        seen = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return edges, tuple(seen)

    edges, state = saved(links.select(*ordered(F.col("a"), F.col("b"))), "links")
    before, step = None, 0
    while state != before and state[0]:
        before, step = state, step + 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a > b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(*ordered(F.col("b"), F.col("m")))
        edges, state = saved(smaller.union(least), f"round-{step}")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b").distinct())

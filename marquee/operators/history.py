"""Every version a stored movie went through while the logged edits were applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.changes import MOVIE_EDIT_FIELDS, delete_movies, order_key
from marquee.operators.validation import validated_movies
from marquee.sources import requests as rq
from marquee.sources.tables import Tables


def movie_history(t: Tables) -> DataFrame:
    """All versions of each stored movie: who made them, when they held, and which fields changed.

    Version 0 is the stored row; every accepted edit adds one, until an accepted deletion ends the history.
    The ten editable fields come last.
    """
    deletions = delete_movies(t).outcomes.where("accepted").select("request_id", "movie_id")
    ended = rq.movie_delete_requests(t.api_requests).select("request_id", "ts").join(deletions, "request_id").select(
        "movie_id", order_key().alias("ended"))
    stored = t.movies.select(
        F.col("id").alias("movie_id"), F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.lit(None).cast("bigint").alias("request_id"), F.lit(None).cast("bigint").alias("changed_by"),
        *MOVIE_EDIT_FIELDS)
    edits = validated_movies(rq.movie_requests(t.api_requests, "movie_update")).where("reason is null").join(
        t.movies.select(F.col("id").alias("movie_id")), "movie_id", "left_semi").select(
        "movie_id", "ts", "request_id", F.col("user_id").alias("changed_by"),
        *[F.col(c).cast(t.movies.schema[c].dataType).alias(c) for c in MOVIE_EDIT_FIELDS])
    versions = stored.unionByName(edits).join(ended, "movie_id", "left").where(
        F.col("request_id").isNull() | F.col("ended").isNull() | (order_key() < F.col("ended")))
    in_order = Window.partitionBy("movie_id").orderBy(F.asc_nulls_first("ts"), F.asc_nulls_first("request_id"))
    before = F.lag(F.struct(*MOVIE_EDIT_FIELDS)).over(in_order)
    numbered = versions.withColumns({
        "version": F.row_number().over(in_order) - 1, "before": before,
        "valid_to": F.coalesce(F.lead("ts").over(in_order), F.col("ended.ts"))})
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in MOVIE_EDIT_FIELDS]))
    return numbered.select(
        "movie_id", "version", "request_id", "changed_by", F.col("ts").alias("valid_from"), "valid_to",
        F.when(F.col("version") == 0, F.array().cast("array<string>")).otherwise(changed).alias("changed"),
        *MOVIE_EDIT_FIELDS)

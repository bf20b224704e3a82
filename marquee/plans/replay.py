"""Replay the whole request log across all twelve request kinds, in (ts, request_id) order.

The bulk change jobs each decide all requests of their kinds at once. What ties the kinds together is whether
the row a request names existed at that moment. So every created user, movie, screen and show gets the order key
of its creation, every deleted movie that of its deletion, and a request that names a row outside its lifetime is
handed to its job as one that names no row at all.

Deletions and bookings depend on each other: a movie with a booking stays, and a deleted movie takes none. One
minimum per movie settles it. Without stored bookings no seat of the movie is sold, so its earliest eligible
booking is always admitted, and a deletion succeeds only before that one.

A slot stays taken for new shows even after the movie shown there is deleted.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import changes
from marquee.operators.changes import id_base, order_key
from marquee.operators.validation import clean_booking_requests, eligibility
from marquee.session import new_run_dir
from marquee.sources import requests as rq
from marquee.sources.sinks import write_version
from marquee.sources.tables import Tables
from marquee.streaming.ledger import Ledger

NO_ROW = (1 << 63) - 1  # an id that no row has


def _born(log: DataFrame, outcomes: DataFrame, id_column: str) -> DataFrame:
    """id_column, born: the order key of the request that created each new row."""
    return log.select("request_id", order_key().alias("born")).join(
        outcomes.where("accepted").select("request_id", id_column), "request_id").drop("request_id")


def _exists() -> Column:
    """Whether a row with the lifetime `born` to `gone` (null: unbounded) exists when the request comes."""
    return (F.col("born").isNull() | (F.col("born") < order_key())) & (
        F.col("gone").isNull() | (order_key() < F.col("gone")))


def _too_early_or_late(named: DataFrame, lifetimes: DataFrame, id_column: str) -> DataFrame:
    """request_id of the requests that name a row outside its lifetime. `named` has request_id, ts and the id."""
    for bound in ("born", "gone"):
        if bound not in lifetimes.columns:
            lifetimes = lifetimes.withColumn(bound, F.lit(None).cast("struct<ts:timestamp_ntz,request_id:bigint>"))
    return named.join(lifetimes, id_column).where(~_exists()).select("request_id").distinct()


def _without(log: DataFrame, requests: DataFrame, column: str, value: Column) -> DataFrame:
    """The log with `column` replaced in the given requests."""
    marked = log.join(requests.withColumn("_hide", F.lit(True)), "request_id", "left")
    return marked.withColumn(column, F.when(F.col("_hide"), value).otherwise(F.col(column))).drop("_hide")


def _naming_no_row(field: str) -> Column:
    """The request body with the id in `field` replaced by one that no row has."""
    fields = F.from_json("body", "map<string,variant>")
    return F.to_json(F.transform_values(
        fields, lambda name, value: F.when(name == field, F.parse_json(F.lit(str(NO_ROW)))).otherwise(value)))


def _first_bookings(t: Tables, baskets: DataFrame, shows_born: DataFrame, movies: DataFrame) -> DataFrame:
    """movie_id, showtime_id, booked: the earliest booking request that passes every check but seats.

    Only the given movies (movie_id) are looked at.
    """
    shows = t.showtimes.select(F.col("id").alias("showtime_id"), "movie_id").join(movies, "movie_id", "left_semi")
    book = baskets.join(shows, "showtime_id", "left_semi")
    early = _too_early_or_late(book.select("request_id", "ts", "showtime_id"), shows_born, "showtime_id")
    passing = eligibility(t, book.join(early, "request_id", "left_anti")).where("reason is null")
    return passing.select("request_id", "ts", "showtime_id").join(shows, "showtime_id").groupBy("movie_id").agg(
        F.min(order_key()).alias("booked"), F.min_by("showtime_id", order_key()).alias("showtime_id"))


def replay(t: Tables, run_dir: str) -> tuple[DataFrame, Tables]:
    """All outcomes (request_id, kind, accepted, reason) and the final tables.

    The log is made distinct and classified once and written partitioned by kind, so each job reads only its own
    kinds. Every job's tables and outcomes are written before the next starts.
    """
    original_log = t.api_requests
    distinct = rq.without_passwords(rq.classify(rq.distinct_log(original_log)))
    log = write_version(distinct, run_dir, "log", partition_by=["kind"])
    outcomes: list[DataFrame] = [log.where("kind = 'unknown'").select(
        "request_id", "kind", F.lit(False).alias("accepted"), F.lit("unknown_route").alias("reason"))]

    def save_outcomes(kind: str, rows: DataFrame) -> DataFrame:
        rows = write_version(rows, run_dir, f"{kind}_outcomes")
        outcomes.append(rows.select("request_id", F.lit(kind).alias("kind"), "accepted", "reason"))
        return rows

    def save_tables(step: str, tables: dict[str, DataFrame]) -> Tables:
        return t.replace(**{name: write_version(df, os.path.join(run_dir, step), name)
                            for name, df in tables.items() if name != "generated_seats"})

    def create(kind: str, job, id_column: str) -> DataFrame:
        nonlocal t
        result = job(t.replace(api_requests=log))
        rows = save_outcomes(kind, result.outcomes)
        t = save_tables(kind, result.tables)
        return write_version(_born(log, rows, id_column), run_dir, f"{kind}_born")

    def hidden(step: str, named: DataFrame, lifetimes: DataFrame, id_column: str) -> DataFrame:
        return write_version(_too_early_or_late(named, lifetimes, id_column), run_dir, f"{step}_hidden")

    users_born = create("register", changes.import_customers, "user_id")
    early = hidden("users", log.select("request_id", "ts", "user_id"), users_born, "user_id")
    log = _without(log, early, "user_id", F.lit(None).cast("bigint"))
    # Booking requests are most of the log, so their bodies are read once.
    baskets = write_version(clean_booking_requests(rq.book_requests(log)), run_dir, "baskets")
    profiles = changes.update_profiles(t.replace(api_requests=log))
    save_outcomes("profile", profiles.outcomes)
    t = save_tables("profile", profiles.tables)

    movies_born = create("movie_create", changes.import_movies, "movie_id")
    screens_born = create("screen_create", changes.import_screens, "screen_id")

    def hide(kind: str, field: str, lifetimes: DataFrame, step: str = "") -> DataFrame:
        """Requests of a kind, naming no row where the one in `field` does not exist yet or any more."""
        rows = log.where(F.col("kind") == kind)
        named = rq.TYPED_REQUESTS[kind](rows).select("request_id", "ts", field)
        outside = hidden(f"{kind}_{step or field}", named, lifetimes, field)
        return _without(rows, outside, "body", _naming_no_row(field))

    # The shows there would be if no movie were deleted, to find the first booking of each movie.
    new_shows = log.where("kind = 'showtime_create'")
    on_screen = hide("showtime_create", "screen_id", screens_born)
    log = log.where("kind != 'showtime_create'").unionByName(on_screen)
    planned = changes.schedule_showtimes(t.replace(api_requests=hide("showtime_create", "movie_id", movies_born)))
    planned_shows = write_version(planned.tables["showtimes"], run_dir, "planned_shows")
    planned_born = write_version(_born(new_shows, planned.outcomes, "showtime_id"), run_dir, "planned_born")

    # Edits, pins and deletions, with a booking for every movie that had one before its first deletion request.
    changed = ["movie_update", "movie_delete"]
    named = log.where(F.col("kind").isin(changed)).select("request_id", "ts", F.col("target_id").alias("movie_id"))
    early = hidden("changes", named, movies_born, "movie_id")
    catalogue = _without(log.where(F.col("kind").isin(changed)), early, "target_id", F.lit(None).cast("bigint"))
    catalogue = catalogue.unionByName(hide("feature", "movie_id", movies_born))
    first_deletion = rq.movie_delete_requests(catalogue).groupBy("movie_id").agg(F.min(order_key()).alias("asked"))
    first_deletion = write_version(first_deletion, run_dir, "first_deletions")
    booked = _first_bookings(t.replace(showtimes=planned_shows), baskets, planned_born, first_deletion)
    booked = write_version(booked, run_dir, "first_bookings")
    kept = booked.join(first_deletion, "movie_id").where("booked < asked").select("showtime_id")
    bookings = t.bookings.select("showtime_id").unionByName(kept)
    catalogue = write_version(catalogue, run_dir, "catalogue_requests")
    per_kind, tables = changes.catalogue_timeline(t.replace(
        api_requests=catalogue, bookings=bookings, showtimes=planned_shows))
    for kind, rows in per_kind.items():
        per_kind[kind] = save_outcomes(kind, rows)
    gone = write_version(_born(log, per_kind["movie_delete"], "movie_id").withColumnRenamed("born", "gone"),
                         run_dir, "movies_gone")
    movies = write_version(movies_born.join(gone, "movie_id", "full_outer"), run_dir, "movie_lifetimes")

    # Shows, bookings and reviews still see deleted movies; requests after the deletion do not name them.
    proposed = hide("showtime_create", "movie_id", movies, "deleted")
    scheduled = changes.schedule_showtimes(t.replace(api_requests=proposed))
    shows_born = _born(new_shows, save_outcomes("showtime_create", scheduled.outcomes), "showtime_id")
    t = save_tables("showtime_create", scheduled.tables)
    shows = t.showtimes.select(F.col("id").alias("showtime_id"), "movie_id").join(gone, "movie_id", "left").join(
        shows_born, "showtime_id", "left").where("born is not null or gone is not null").drop("movie_id")
    shows = write_version(shows, run_dir, "show_lifetimes")
    outside = hidden("book", baskets.select("request_id", "ts", "showtime_id"), shows, "showtime_id")
    baskets = write_version(_without(baskets, outside, "showtime_id", F.lit(NO_ROW)), run_dir, "known_baskets")
    cancellations = write_version(log.where("kind = 'cancel'"), run_dir, "cancellations")
    ledger = Ledger(t, os.path.join(run_dir, "ledger"), id_base(t.bookings), by_time=True)
    outcomes.append(ledger.apply(cancellations, 0, baskets).select("request_id", "kind", "accepted", "reason"))
    t = save_tables("bookings", ledger.final_tables(cancellations, baskets))

    moderated = log.where("kind = 'moderate'")
    written = rq.review_requests(log).select((F.col("request_id") + id_base(t.feedback)).alias("target_id"), "movie_id")
    reviews_gone = t.feedback.select(F.col("id").alias("target_id"), "movie_id").unionByName(written).join(
        gone, "movie_id").drop("movie_id")
    late = hidden("moderate", moderated.select("request_id", "ts", "target_id"), reviews_gone, "target_id")
    moderated = _without(moderated, late, "target_id", F.lit(None).cast("bigint"))
    requests = write_version(hide("review", "movie_id", movies).unionByName(moderated), run_dir, "review_requests")
    _, _, feedback = changes.reviews_with_moderation(t.replace(api_requests=requests), save_outcomes)

    tables["showtimes"] = t.showtimes.join(gone, "movie_id", "left_anti").select(t.showtimes.columns)
    tables["feedback"] = feedback.join(gone, "movie_id", "left_anti").select(feedback.columns)
    t = save_tables("final", tables)

    everything = outcomes[0]
    for rows in outcomes[1:]:
        everything = everything.unionByName(rows)
    return everything, t.replace(api_requests=original_log)


def replay_request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome per distinct request after replaying the whole log; new tables in the run folder."""
    run = new_run_dir(spark, "replay_request_log")
    outcomes, _ = replay(Tables.load(spark, tables_dir), run)
    return write_version(outcomes, run, "outcomes")


def request_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and rejected counts per kind and reason after the replay."""
    outcomes = replay_request_log(spark, tables_dir)
    return outcomes.groupBy("kind", F.coalesce("reason", F.lit("accepted")).alias("reason")).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count_if("accepted").cast("bigint").alias("accepted"),
    )

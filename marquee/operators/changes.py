"""Bulk changes to the catalogue, screens, schedule, accounts and reviews.

Each job takes a table of requests instead of one request, and returns the
new table versions and one outcome per request. The result equals applying
the requests one at a time in (ts, request_id) order. Rules that depend on
earlier requests ("a duplicate of one accepted earlier", "the last edit
wins") are answered with per-key aggregates over the ordering key
(`min`/`max_by` with a map-side partial step) and joins, never with a
sequential loop or an unpartitioned window.

New rows get ids `base + request_id`, where `base` is the table's largest
id: request ids are unique, so new ids are unique and stable on a re-run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee import config
from marquee.functions.text import (
    blank_or_zero, clean_text, is_blank, lenient_int, pad_start_time, strict_date,
)
from marquee.operators.catalog import pinned_movie_id
from marquee.operators.seating import generate_seats
from marquee.operators.validation import customer_ids, first_reason, validated_movies
from marquee.sources import requests as rq
from marquee.sources.tables import Tables, table_schema


@dataclass
class ChangeResult:
    """Outcome rows (one per request) and the table versions the change produced."""

    outcomes: DataFrame
    tables: dict[str, DataFrame]


def order_key() -> Column:
    """Requests apply in (ts, request_id) order."""
    return F.struct(F.col("ts"), F.col("request_id"))


def id_base(df: DataFrame, column: str = "id") -> int:
    """Largest id of a table (0 when empty): one scalar from a global aggregate."""
    row = df.agg(F.max(column).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def new_id(base: int) -> Column:
    return (F.lit(base).cast("bigint") + F.col("request_id")).cast("bigint")


def first_valid(candidates: DataFrame, keys: list[str]) -> DataFrame:
    """keys + first_ord: the earliest request per key among the candidates."""
    return candidates.groupBy(*keys).agg(F.min(order_key()).alias("first_ord"))


def _as_table(df: DataFrame, name: str) -> DataFrame:
    """Columns of a table in declared order with declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table_schema(name).fields])


# ---------------------------------------------------------------- movies

def import_movies(t: Tables) -> ChangeResult:
    """Append every valid movie-create request to the catalogue."""
    base = id_base(t.movies)
    v = validated_movies(rq.movie_requests(t.api_requests, "movie_create"))
    accepted = F.col("reason").isNull()
    outcomes = v.select(
        "request_id", accepted.alias("accepted"), "reason",
        F.when(accepted, new_id(base)).alias("movie_id"),
        F.when(accepted, F.col("title")).alias("title"),
        F.when(accepted, F.col("status")).alias("status"),
    )
    added = v.filter(accepted).withColumn("id", new_id(base))
    movies = t.movies.unionByName(_as_table(added, "movies"))
    return ChangeResult(outcomes, {"movies": movies})


MOVIE_EDIT_FIELDS = ["title", "description", "duration_minutes", "language", "age_rating", "release_date",
                     "status", "poster_url", "backdrop_url", "trailer_url"]


def update_movies(t: Tables) -> ChangeResult:
    """Apply movie edits in order; the last accepted edit per movie wins.

    When any accepted edit gives the featured movie another status than
    now_showing, the featured setting is removed, even if a later edit
    restores it.
    """
    v = validated_movies(rq.movie_requests(t.api_requests, "movie_update"))
    existing = t.movies.select(F.col("id").alias("movie_id"), F.lit(True).alias("exists"))
    r = v.join(existing, "movie_id", "left")
    reason = F.when(F.col("exists").isNull(), F.lit("not_found")).otherwise(F.col("reason"))
    r = r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    outcomes = r.select("request_id", "movie_id", "accepted", "reason")
    ok = r.filter("accepted")
    last = ok.groupBy("movie_id").agg(
        F.max_by(F.struct(*MOVIE_EDIT_FIELDS), order_key()).alias("e")
    ).select(F.col("movie_id").alias("id"), F.lit(True).alias("edited"),
             *[F.col("e")[c].alias(f"new_{c}") for c in MOVIE_EDIT_FIELDS])
    movies = t.movies.join(last, "id", "left").select(
        "id", *[F.when(F.col("edited"), F.col(f"new_{c}")).otherwise(F.col(c)).alias(c)
                for c in MOVIE_EDIT_FIELDS])
    pin = pinned_movie_id(t.app_settings)
    leaves = ok.filter(F.col("status") != "now_showing").select(F.col("movie_id").alias("pin")).distinct()
    cleared = pin.join(leaves, "pin", "left_semi").select(F.lit(True).alias("clear"))
    settings = _drop_featured_when(t.app_settings, cleared)
    return ChangeResult(outcomes, {"movies": _as_table(movies, "movies"), "app_settings": settings})


def _drop_featured_when(app_settings: DataFrame, flag: DataFrame) -> DataFrame:
    """Remove the featured setting row when `flag` (zero or one row) holds a row.

    The settings table is a handful of rows and the flag at most one, so
    both sides are broadcast.
    """
    marked = app_settings.withColumn("k", F.lit(config.FEATURED_KEY)).join(
        F.broadcast(flag.withColumn("k", F.lit(config.FEATURED_KEY)).dropDuplicates(["k"])), "k", "left")
    keep = ~((F.col("setting_key") == config.FEATURED_KEY) & F.coalesce(F.col("clear"), F.lit(False)))
    return _as_table(marked.filter(keep), "app_settings")


def delete_movies(t: Tables, save: Callable[[DataFrame], DataFrame] = lambda decided: decided) -> ChangeResult:
    """Delete movies without bookings, cascading to shows, reviews, genre links and the pin.

    All table versions follow from the decisions; `save` can store these, so that they are worked out once.
    """
    req = rq.movie_delete_requests(t.api_requests)
    existing = t.movies.select(F.col("id").alias("movie_id"), F.lit(True).alias("exists"))
    booked = (
        t.bookings.select("showtime_id").distinct()
        .join(t.showtimes.select(F.col("id").alias("showtime_id"), "movie_id"), "showtime_id")
        .select("movie_id").distinct().withColumn("has_bookings", F.lit(True))
    )
    r = req.join(existing, "movie_id", "left").join(booked, "movie_id", "left")
    removable = F.col("exists").isNotNull() & F.col("has_bookings").isNull()
    first = first_valid(r.filter(removable), ["movie_id"])
    r = r.join(first, "movie_id", "left")
    reason = first_reason(
        (F.col("exists").isNull(), "not_found"),
        (F.col("has_bookings").isNotNull(), "has_bookings"),
        (order_key() != F.col("first_ord"), "not_found"),
    )
    r = r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    outcomes = save(r.select("request_id", "movie_id", "accepted", "reason"))
    gone = outcomes.filter("accepted").select("movie_id").distinct()
    gone_id = gone.withColumnRenamed("movie_id", "id")
    movies = t.movies.join(gone_id, "id", "left_anti")
    showtimes = t.showtimes.join(gone, "movie_id", "left_anti")
    feedback = t.feedback.join(gone, "movie_id", "left_anti")
    movie_genres = t.movie_genres.join(gone, "movie_id", "left_anti")
    pin = pinned_movie_id(t.app_settings)
    cleared = pin.join(gone.withColumnRenamed("movie_id", "pin"), "pin", "left_semi").select(
        F.lit(True).alias("clear"))
    settings = _drop_featured_when(t.app_settings, cleared)
    return ChangeResult(outcomes, {
        "movies": movies, "showtimes": showtimes, "feedback": feedback, "movie_genres": movie_genres,
        "app_settings": settings,
    })


def set_featured_movie(t: Tables) -> ChangeResult:
    """Pin a now-showing movie; the last accepted request wins."""
    req = rq.feature_requests(t.api_requests)
    showing = t.movies.filter(F.col("status") == "now_showing").select(
        F.col("id").alias("movie_id"), F.lit(True).alias("showing"))
    r = req.join(showing, "movie_id", "left")
    r = r.withColumn("reason", first_reason((F.col("showing").isNull(), "not_now_showing"))) \
        .withColumn("accepted", F.col("reason").isNull())
    outcomes = r.select("request_id", "movie_id", "accepted", "reason")
    last = r.filter("accepted").agg(F.max_by(F.struct("movie_id", "ts"), order_key()).alias("w")) \
        .filter(F.col("w").isNotNull()).select(
            F.lit(config.FEATURED_KEY).alias("setting_key"),
            F.col("w.movie_id").cast("string").alias("setting_value"),
            F.col("w.ts").alias("updated_at"))
    # The winning row is at most one; the settings table is a handful of rows.
    kept = t.app_settings.join(F.broadcast(last.select("setting_key")), "setting_key", "left_anti")
    settings = _as_table(kept.unionByName(last), "app_settings")
    return ChangeResult(outcomes, {"app_settings": settings})


# ---------------------------------------------------------------- screens and schedule

def import_screens(t: Tables) -> ChangeResult:
    """Add valid new screens with their generated seat layouts."""
    screen_base = id_base(t.screens)
    seat_base = id_base(t.seats)
    req = rq.screen_requests(t.api_requests)
    r = req.select(
        "request_id", "ts",
        F.coalesce(clean_text("name"), F.lit("")).alias("name"),
        F.when(F.col("screen_type").isNull(), F.lit(config.DEFAULT_SCREEN_TYPE))
        .otherwise(clean_text("screen_type")).alias("screen_type"),
        F.when(F.col("row_count_raw").isNull(), F.lit(config.DEFAULT_ROWS).cast("bigint"))
        .otherwise(lenient_int("row_count_raw")).alias("rows"),
        F.when(F.col("seats_per_row_raw").isNull(), F.lit(config.DEFAULT_SEATS_PER_ROW).cast("bigint"))
        .otherwise(lenient_int("seats_per_row_raw")).alias("seats_per_row"),
    ).withColumn("name_key", F.lower("name"))
    stored = t.screens.select(F.lower("name").alias("name_key"), F.lit(True).alias("taken")).dropDuplicates(
        ["name_key"])
    r = r.join(stored, "name_key", "left")
    layout_bad = ~(F.col("rows").between(1, config.MAX_ROWS) & F.col("seats_per_row").between(1, config.MAX_SEATS_PER_ROW))
    pre = first_reason((F.col("name") == "", "missing_name"), (layout_bad, "invalid_layout"))
    r = r.withColumn("pre", pre)
    first = first_valid(r.filter(F.col("pre").isNull() & F.col("taken").isNull()), ["name_key"])
    r = r.join(first, "name_key", "left")
    reason = F.coalesce(F.col("pre"), first_reason(
        (F.col("taken").isNotNull() | (order_key() != F.col("first_ord")), "duplicate_name")))
    r = r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()) \
        .withColumn("screen_id", F.when(F.col("accepted"), new_id(screen_base))) \
        .withColumn("total_seats", F.when(F.col("accepted"), (F.col("rows") * F.col("seats_per_row")).cast("int")))
    outcomes = r.select("request_id", "accepted", "reason", "screen_id", "total_seats")
    ok = r.filter("accepted")
    new_screens = ok.select(F.col("screen_id").alias("id"), "name", "screen_type", "total_seats",
                            F.lit(True).alias("is_active"))
    layout = generate_seats(ok.select("request_id", "screen_id", "rows", "seats_per_row"))
    # Seat ids: base + request_id × 1000 + row × 30 + number; a screen holds at most 780 seats.
    new_seats = layout.select(
        (F.lit(seat_base).cast("bigint") + F.col("request_id") * 1000 + F.col("r") * config.MAX_SEATS_PER_ROW
         + F.col("seat_number")).alias("id"),
        "screen_id", "row_label", "seat_number", "seat_type", "price_multiplier", "is_active")
    return ChangeResult(outcomes, {
        "screens": t.screens.unionByName(_as_table(new_screens, "screens")),
        "seats": t.seats.unionByName(_as_table(new_seats, "seats")),
        "generated_seats": layout.select("request_id", "row_label", "seat_number", "seat_type",
                                         "price_multiplier", "is_active"),
    })


def schedule_showtimes(t: Tables) -> ChangeResult:
    """Add valid proposed shows as scheduled; equal starts on a screen and date clash."""
    base = id_base(t.showtimes)
    req = rq.showtime_requests(t.api_requests)
    movies = t.movies.select(F.col("id").alias("movie_id"), F.lit(True).alias("movie_ok"))
    screens = t.screens.select(F.col("id").alias("screen_id"), F.lit(True).alias("screen_ok"))
    stored = t.showtimes.filter(F.col("status") == "scheduled").select(
        "screen_id", F.date_format("show_date", "yyyy-MM-dd").alias("show_date"), "start_time",
        F.lit(True).alias("held")).dropDuplicates(["screen_id", "show_date", "start_time"])
    r = (
        req.withColumn("start_time", pad_start_time("start_time"))
        .withColumn("date_value", strict_date("show_date"))
        .join(movies, "movie_id", "left").join(screens, "screen_id", "left")
        .join(stored, ["screen_id", "show_date", "start_time"], "left")
    )
    pre = first_reason(
        (~F.substring(F.coalesce("start_time", F.lit("")), 1, 5).isin(*config.TIME_SLOTS), "invalid_slot"),
        ((F.col("movie_id") < 1) | (F.col("screen_id") < 1) | is_blank("show_date")
         | F.col("base_price").isNull() | ~F.coalesce("above_zero", F.lit(False)), "missing_required"),
        (F.col("date_value").isNull(), "invalid_date"),
        (F.col("movie_ok").isNull() | F.col("screen_ok").isNull(), "unknown_reference"),
    )
    r = r.withColumn("pre", pre)
    first = first_valid(r.filter(F.col("pre").isNull() & F.col("held").isNull()),
                        ["screen_id", "show_date", "start_time"])
    r = r.join(first, ["screen_id", "show_date", "start_time"], "left")
    reason = F.coalesce(F.col("pre"), first_reason(
        (F.col("held").isNotNull() | (order_key() != F.col("first_ord")), "slot_conflict")))
    r = r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    outcomes = r.select(
        "request_id", "accepted", "reason",
        F.when(F.col("accepted"), new_id(base)).alias("showtime_id"),
        F.when(F.col("accepted"), F.col("start_time")).alias("start_time"))
    added = r.filter("accepted").select(
        new_id(base).alias("id"), "movie_id", "screen_id", F.col("date_value").alias("show_date"), "start_time",
        "base_price", F.lit("scheduled").alias("status"))
    return ChangeResult(outcomes, {"showtimes": t.showtimes.unionByName(_as_table(added, "showtimes"))})


# ---------------------------------------------------------------- accounts

def import_customers(t: Tables) -> ChangeResult:
    """Register customers; duplicate emails (stored or earlier in the run) are refused."""
    base = id_base(t.users)
    req = rq.register_requests(t.api_requests)
    r = req.select(
        "request_id", "ts",
        F.coalesce(clean_text("first_name"), F.lit("")).alias("first_name"),
        F.coalesce(clean_text("last_name"), F.lit("")).alias("last_name"),
        F.lower(F.coalesce(clean_text("email"), F.lit(""))).alias("email"),
        F.when(blank_or_zero("phone"), F.lit(None).cast("string")).otherwise(clean_text("phone")).alias("phone"),
    )
    stored = t.users.select(F.lower(clean_text("email")).alias("email"), F.lit(True).alias("taken")) \
        .dropDuplicates(["email"])
    r = r.join(stored, "email", "left")
    pre = first_reason(
        ((F.col("first_name") == "") | (F.col("last_name") == "") | (F.col("email") == ""), "missing_required"))
    r = r.withColumn("pre", pre)
    first = first_valid(r.filter(F.col("pre").isNull() & F.col("taken").isNull()), ["email"])
    r = r.join(first, "email", "left")
    reason = F.coalesce(F.col("pre"), first_reason(
        (F.col("taken").isNotNull() | (order_key() != F.col("first_ord")), "duplicate_email")))
    r = r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    outcomes = r.select(
        "request_id", "accepted", "reason",
        F.when(F.col("accepted"), new_id(base)).alias("user_id"),
        F.when(F.col("accepted"), F.col("email")).alias("email"),
        F.when(F.col("accepted"), F.col("phone")).alias("phone"))
    added = r.filter("accepted").select(
        new_id(base).alias("id"), F.lit(config.ROLE_CUSTOMER).cast("bigint").alias("role_id"),
        "first_name", "last_name", "email", "phone", F.lit(True).alias("is_active"),
        F.col("ts").alias("created_at"))
    return ChangeResult(outcomes, {"users": t.users.unionByName(_as_table(added, "users"))})


def update_profiles(t: Tables) -> ChangeResult:
    """Replace customers' names and phone; the last accepted edit per customer wins."""
    req = rq.profile_requests(t.api_requests)
    customers = customer_ids(t).withColumn("is_customer", F.lit(True))
    r = req.join(customers, "user_id", "left").select(
        "request_id", "ts", "user_id", "is_customer",
        F.coalesce(clean_text("first_name"), F.lit("")).alias("first_name"),
        F.coalesce(clean_text("last_name"), F.lit("")).alias("last_name"),
        F.when(is_blank("phone"), F.lit(None).cast("string")).otherwise(clean_text("phone")).alias("phone"),
    )
    reason = first_reason(
        (F.col("is_customer").isNull(), "not_customer"),
        ((F.col("first_name") == "") | (F.col("last_name") == ""), "missing_required"),
    )
    r = r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    outcomes = r.select("request_id", "user_id", "accepted", "reason")
    last = r.filter("accepted").groupBy("user_id").agg(
        F.max_by(F.struct("first_name", "last_name", "phone"), order_key()).alias("p")
    ).select(F.col("user_id").alias("id"), F.lit(True).alias("edited"), "p")
    users = t.users.join(last, "id", "left").select(
        "id", "role_id",
        F.when(F.col("edited"), F.col("p.first_name")).otherwise(F.col("first_name")).alias("first_name"),
        F.when(F.col("edited"), F.col("p.last_name")).otherwise(F.col("last_name")).alias("last_name"),
        "email",
        F.when(F.col("edited"), F.col("p.phone")).otherwise(F.col("phone")).alias("phone"),
        "is_active", "created_at")
    return ChangeResult(outcomes, {"users": users})


# ---------------------------------------------------------------- reviews

def upsert_reviews(t: Tables) -> ChangeResult:
    """Insert or replace reviews, one per (user, movie); accepted ones go back to pending."""
    base = id_base(t.feedback)
    req = rq.review_requests(t.api_requests)
    customers = customer_ids(t).withColumn("is_customer", F.lit(True))
    movies = t.movies.select(F.col("id").alias("movie_id"), F.lit(True).alias("movie_ok"))
    r = req.join(customers, "user_id", "left").join(movies, "movie_id", "left")
    reason = first_reason(
        (F.col("is_customer").isNull(), "not_customer"),
        (~F.col("rating").between(1, 5), "invalid_rating"),
        (F.coalesce(F.col("comment"), F.lit("")) == "", "empty_comment"),
        (F.col("movie_ok").isNull(), "unknown_reference"),
    )
    r = r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    ok = r.filter("accepted")
    stored = t.feedback.groupBy("user_id", "movie_id").agg(F.min("id").alias("stored_id"))
    per_key = ok.groupBy("user_id", "movie_id").agg(
        F.min(F.struct(order_key().alias("o"), F.col("request_id").alias("rid"))).alias("first"),
        F.max_by(F.struct("rating", "comment", "ts"), order_key()).alias("last"),
    ).join(stored, ["user_id", "movie_id"], "left").withColumn(
        "kept_id", F.coalesce(F.col("stored_id"), F.lit(base).cast("bigint") + F.col("first.rid")))
    r = r.join(per_key.select("user_id", "movie_id", "kept_id", "stored_id", F.col("first.rid").alias("first_rid")),
               ["user_id", "movie_id"], "left")
    is_new = F.col("stored_id").isNull() & (F.col("request_id") == F.col("first_rid"))
    outcomes = r.select(
        "request_id", "accepted", "reason",
        F.when(F.col("accepted"), F.col("kept_id")).alias("feedback_id"),
        F.when(F.col("accepted"), is_new).alias("is_new"))
    latest = per_key.select(
        F.col("kept_id").alias("id"), "user_id", "movie_id", F.col("last.rating").alias("rating"),
        F.col("last.comment").alias("comment"), F.lit("pending").alias("status"),
        F.col("last.ts").alias("created_at"))
    feedback = t.feedback.join(latest.select("id"), "id", "left_anti").unionByName(_as_table(latest, "feedback"))
    return ChangeResult(outcomes, {"feedback": feedback})


def moderate_reviews(t: Tables) -> ChangeResult:
    """Apply moderator status changes; the last accepted one per review wins."""
    req = rq.moderate_requests(t.api_requests)
    existing = t.feedback.select(F.col("id").alias("feedback_id"), F.lit(True).alias("exists")).dropDuplicates(
        ["feedback_id"])
    r = req.join(existing, "feedback_id", "left")
    reason = first_reason(
        (~F.coalesce(F.col("status"), F.lit("")).isin(*config.FEEDBACK_STATUSES), "invalid_status"),
        (F.col("exists").isNull(), "not_found"),
    )
    r = r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    outcomes = r.select("request_id", "feedback_id", "accepted", "reason")
    last = r.filter("accepted").groupBy("feedback_id").agg(
        F.max_by("status", order_key()).alias("new_status")).withColumnRenamed("feedback_id", "id")
    feedback = t.feedback.join(last, "id", "left").withColumn(
        "status", F.coalesce("new_status", "status")).drop("new_status")
    return ChangeResult(outcomes, {"feedback": _as_table(feedback, "feedback")})



def reviews_with_moderation(
    t: Tables, save: Callable[[str, DataFrame], DataFrame] = lambda kind, outcomes: outcomes,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Review submissions and moderation decisions interleaved in (ts, request_id) order.

    Both change the feedback table: an accepted submission sends its review
    back to pending, an accepted decision sets the status. A decision may
    name a review submitted earlier in the same run. Returns the submission
    outcomes, the decision outcomes and the final feedback table; the final
    status of a review is that of its latest accepted event, its rating,
    comment and created_at those of its latest accepted submission.
    `save` can store the outcomes of a request kind, so that what follows from them doesn't decide again.
    """
    submitted = save("review", upsert_reviews(t).outcomes)
    reviews = rq.review_requests(t.api_requests).select("request_id", "ts", "user_id", "movie_id", "rating",
                                                        "comment")
    accepted_sub = submitted.filter("accepted").select("request_id", "feedback_id", "is_new").join(
        reviews, "request_id")
    created = accepted_sub.filter("is_new").select("feedback_id", order_key().alias("created_ord"),
                                                   "user_id", "movie_id")
    stored = t.feedback.select(F.col("id").alias("feedback_id"), F.lit(True).alias("stored")).dropDuplicates(
        ["feedback_id"])
    mod = rq.moderate_requests(t.api_requests).join(stored, "feedback_id", "left").join(
        created.select("feedback_id", "created_ord"), "feedback_id", "left")
    exists = F.col("stored").isNotNull() | (F.col("created_ord").isNotNull() & (F.col("created_ord") < order_key()))
    reason = first_reason(
        (~F.coalesce(F.col("status"), F.lit("")).isin(*config.FEEDBACK_STATUSES), "invalid_status"),
        (~exists, "not_found"),
    )
    mod = mod.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    mod_outcomes = save("moderate", mod.select("request_id", "feedback_id", "accepted", "reason"))
    events = accepted_sub.select("feedback_id", order_key().alias("o"), F.lit("pending").alias("new_status")) \
        .unionByName(mod.filter("accepted").select("feedback_id", order_key().alias("o"),
                                                   F.col("status").alias("new_status")))
    last_status = events.groupBy("feedback_id").agg(F.max_by("new_status", "o").alias("new_status"))
    last_text = accepted_sub.groupBy("feedback_id").agg(
        F.max_by(F.struct("rating", "comment", "ts"), order_key()).alias("x"))
    changes_ = last_status.join(last_text, "feedback_id", "left").join(
        created.select("feedback_id", "user_id", "movie_id"), "feedback_id", "left")
    base = t.feedback.withColumnRenamed("id", "feedback_id").join(changes_.withColumnRenamed(
        "user_id", "new_user").withColumnRenamed("movie_id", "new_movie"), "feedback_id", "full_outer")
    feedback = base.select(
        F.col("feedback_id").alias("id"),
        F.coalesce("user_id", "new_user").alias("user_id"),
        F.coalesce("movie_id", "new_movie").alias("movie_id"),
        F.coalesce(F.col("x.rating"), F.col("rating")).alias("rating"),
        F.coalesce(F.col("x.comment"), F.col("comment")).alias("comment"),
        F.coalesce("new_status", "status").alias("status"),
        F.coalesce(F.col("x.ts"), F.col("created_at")).alias("created_at"),
    )
    return submitted, mod_outcomes, _as_table(feedback, "feedback")


def catalogue_timeline(t: Tables) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Movie edits, pins and deletions interleaved in (ts, request_id) order.

    * A deletion is decided as `delete_movies` decides it (a movie's bookings
      never change here).
    * An edit is not_found once its movie was deleted earlier.
    * A pin sees the movie's status as of the pin: the latest accepted edit
      before it, else the stored status (an as-of lookup per movie, done with
      a window partitioned by movie).
    * The settings row ends as the last accepted pin, removed when a later
      accepted edit takes that movie out of now_showing or deletes it; with no
      accepted pin, the stored pin is removed on the same condition.

    Returns the outcomes per kind and the new table versions.
    """
    deleted = delete_movies(t)
    del_req = rq.movie_delete_requests(t.api_requests).select("request_id", order_key().alias("o"))
    gone = deleted.outcomes.filter("accepted").join(del_req, "request_id").groupBy("movie_id").agg(
        F.min("o").alias("deleted_at"))

    v = validated_movies(rq.movie_requests(t.api_requests, "movie_update"))
    existing = t.movies.select(F.col("id").alias("movie_id"), F.lit(True).alias("exists"))
    u = v.join(existing, "movie_id", "left").join(gone, "movie_id", "left")
    before_delete = F.col("deleted_at").isNull() | (order_key() < F.col("deleted_at"))
    u = u.withColumn("reason", F.when(F.col("exists").isNull() | ~before_delete, F.lit("not_found"))
                     .otherwise(F.col("reason"))).withColumn("accepted", F.col("reason").isNull())
    update_out = u.select("request_id", "movie_id", "accepted", "reason")
    edits = u.filter("accepted")

    f = rq.feature_requests(t.api_requests)
    stored_status = t.movies.select(F.col("id").alias("movie_id"), "status")
    timeline = (
        stored_status.select("movie_id", F.lit(0).alias("phase"), F.lit(None).cast("timestamp_ntz").alias("ts"),
                             F.lit(None).cast("bigint").alias("request_id"), "status")
        .unionByName(edits.select("movie_id", F.lit(1).alias("phase"), "ts", "request_id", "status"))
        .unionByName(f.select("movie_id", F.lit(1).alias("phase"), "ts", "request_id",
                              F.lit(None).cast("string").alias("status")))
    )
    as_of = Window.partitionBy("movie_id").orderBy("phase", "ts", "request_id").rowsBetween(
        Window.unboundedPreceding, -1)
    seen = timeline.withColumn("status_then", F.last("status", ignorenulls=True).over(as_of))
    fr = f.join(seen.filter(F.col("status").isNull() & (F.col("phase") == 1))
                .select("request_id", "status_then"), "request_id", "left").join(gone, "movie_id", "left")
    showing = (F.col("status_then") == "now_showing") & before_delete
    fr = fr.withColumn("reason", F.when(~F.coalesce(showing, F.lit(False)), F.lit("not_now_showing"))) \
        .withColumn("accepted", F.col("reason").isNull())
    feature_out = fr.select("request_id", "movie_id", "accepted", "reason")

    # The candidate pin: the last accepted pin request, else the stored pin (at most one row).
    new_pin = fr.filter("accepted").select(
        "movie_id", order_key().alias("set_at"), F.col("ts").alias("set_ts"), F.lit(True).alias("new"),
        F.lit(1).alias("prio"), order_key().alias("o"))
    old_pin = pinned_movie_id(t.app_settings).select(
        F.col("pin").alias("movie_id"), F.lit(None).cast("struct<ts:timestamp_ntz,request_id:bigint>").alias("set_at"),
        F.lit(None).cast("timestamp_ntz").alias("set_ts"), F.lit(False).alias("new"), F.lit(0).alias("prio"),
        F.lit(None).cast("struct<ts:timestamp_ntz,request_id:bigint>").alias("o"))
    candidate = new_pin.unionByName(old_pin).agg(
        F.max_by(F.struct("movie_id", "set_at", "set_ts", "new"), F.struct("prio", "o")).alias("c")
    ).filter(F.col("c").isNotNull()).select("c.*")
    clearing = (
        edits.filter(F.col("status") != "now_showing").select("movie_id", order_key().alias("o"))
        .unionByName(gone.select("movie_id", F.col("deleted_at").alias("o")))
    )
    hits = clearing.join(candidate.select("movie_id", "set_at"), "movie_id").filter(
        F.col("set_at").isNull() | (F.col("o") > F.col("set_at"))).select("movie_id").distinct()
    pin = candidate.join(hits.withColumn("cleared", F.lit(True)), "movie_id", "left").withColumn(
        "cleared", F.coalesce("cleared", F.lit(False)))
    # Drop the stored row when a new pin replaces it or the pin was cleared; add the surviving new pin.
    kept = _drop_featured_when(t.app_settings, pin.filter(F.col("new") | F.col("cleared")).select(
        F.lit(True).alias("clear")))
    new_row = pin.filter(F.col("new") & ~F.col("cleared")).select(
        F.lit(config.FEATURED_KEY).alias("setting_key"), F.col("movie_id").cast("string").alias("setting_value"),
        F.col("set_ts").alias("updated_at"))
    settings = kept.unionByName(new_row)

    last = edits.groupBy("movie_id").agg(F.max_by(F.struct(*MOVIE_EDIT_FIELDS), order_key()).alias("e")).select(
        F.col("movie_id").alias("id"), F.lit(True).alias("edited"),
        *[F.col("e")[c].alias(f"new_{c}") for c in MOVIE_EDIT_FIELDS])
    movies = t.movies.join(last, "id", "left").select(
        "id", *[F.when(F.col("edited"), F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in MOVIE_EDIT_FIELDS])
    tables = dict(deleted.tables)
    tables["movies"] = _as_table(movies, "movies").join(gone.withColumnRenamed("movie_id", "id"), "id", "left_anti")
    tables["app_settings"] = _as_table(settings, "app_settings")
    return {"movie_update": update_out, "feature": feature_out, "movie_delete": deleted.outcomes}, tables

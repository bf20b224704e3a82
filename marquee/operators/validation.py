"""Request cleaning and checks that need no seat state.

Every check is a column expression or a join, and the first failing rule
wins through one ordered `when` chain, so each request gets exactly one
reason (null when it passes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee import config
from marquee.functions.money import show_start
from marquee.functions.text import (
    blank_or_zero, clean_text, digits_only, is_blank, lenient_int, pad_start_time, strict_date,
)
from marquee.sources import requests as rq
from marquee.sources.tables import Tables


def first_reason(*rules: tuple[Column, str]) -> Column:
    """The reason of the first rule whose condition holds, else null."""
    expr = None
    for cond, reason in rules:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(reason)) if expr is None else expr.when(c, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


# ---------------------------------------------------------------- movies

def clean_movie_fields(df: DataFrame) -> DataFrame:
    """Cleaned movie fields from raw request text; absent text becomes ''."""
    def text(c: str) -> Column:
        return clean_text(F.coalesce(F.col(c), F.lit("")))

    def optional_url(c: str) -> Column:
        return F.when(blank_or_zero(c), F.lit(None).cast("string")).otherwise(clean_text(c))

    return df.select(
        *[c for c in df.columns if c not in rq.MOVIE_FIELDS],
        text("title").alias("title"),
        text("description").alias("description"),
        lenient_int("duration_minutes").alias("duration_raw"),
        F.when(blank_or_zero("language"), F.lit(config.DEFAULT_LANGUAGE)).otherwise(clean_text("language"))
        .alias("language"),
        F.when(blank_or_zero("age_rating"), F.lit(config.DEFAULT_AGE_RATING)).otherwise(clean_text("age_rating"))
        .alias("age_rating"),
        text("release_date").alias("release_text"),
        F.coalesce(clean_text("status"), F.lit(config.DEFAULT_MOVIE_STATUS)).alias("status"),
        text("poster_url").alias("poster_url"),
        optional_url("backdrop_url").alias("backdrop_url"),
        optional_url("trailer_url").alias("trailer_url"),
    )


def movie_reason() -> Column:
    return first_reason(
        ((F.col("title") == "") | (F.col("description") == "") | (F.col("release_text") == "")
         | (F.col("poster_url") == "") | (F.col("duration_raw") < 1), "missing_required"),
        (~F.col("status").isin(*config.MOVIE_STATUSES), "invalid_status"),
        (strict_date("release_text").isNull(), "invalid_date"),
    )


VALIDATED_MOVIE_COLUMNS = ["reason", "title", "description", "duration_minutes", "language", "age_rating",
                           "release_date", "status", "poster_url", "backdrop_url", "trailer_url"]


def validated_movies(movie_requests: DataFrame) -> DataFrame:
    """Movie requests with cleaned fields, defaults and their first failing reason."""
    c = clean_movie_fields(movie_requests)
    keep = [x for x in movie_requests.columns if x not in rq.MOVIE_FIELDS]
    return c.select(
        *keep,
        movie_reason().alias("reason"),
        "title", "description",
        F.col("duration_raw").try_cast("int").alias("duration_minutes"),
        "language", "age_rating",
        strict_date("release_text").alias("release_date"),
        "status", "poster_url", "backdrop_url", "trailer_url",
    )


def validate_movies(api_requests: DataFrame) -> DataFrame:
    """Create and edit requests for movies, cleaned, with their first failing reason."""
    both = rq.movie_requests(api_requests, "movie_create").unionByName(
        rq.movie_requests(api_requests, "movie_update"))
    return validated_movies(both).select("request_id", *VALIDATED_MOVIE_COLUMNS)


# ---------------------------------------------------------------- bookings

def clean_booking_requests(book: DataFrame) -> DataFrame:
    """Cleaned show id, seat list, payment method and the form-level reason.

    Seat entries are coerced like any number, zeros dropped and repeats
    removed keeping first occurrences; a missing or non-list field is empty.
    """
    seats = F.array_distinct(F.filter(
        F.transform(F.coalesce(F.col("seat_ids_raw"), F.array().cast("array<string>")), lambda x: lenient_int(x)),
        lambda x: x != 0,
    ))
    cleaned = book.select(
        "request_id", "ts", "user_id",
        lenient_int("showtime_raw").alias("showtime_id"),
        seats.alias("seat_ids"),
        F.coalesce(clean_text("method_raw"), F.lit("visa")).alias("method"),
        clean_text("cardholder_name").alias("cardholder_name"),
        digits_only("card_last_four").alias("card_digits"),
    )
    reason = first_reason(
        (F.col("showtime_id") <= 0, "invalid_showtime"),
        (F.size("seat_ids") == 0, "no_seats"),
        (F.size("seat_ids") > config.MAX_SEATS_PER_BOOKING, "too_many_seats"),
        (is_blank("cardholder_name") | ~F.coalesce(F.col("card_digits").rlike(r"^[0-9]{4}$"), F.lit(False)),
         "invalid_payment"),
    )
    return cleaned.withColumn("form_reason", reason)


def validate_booking_requests(api_requests: DataFrame) -> DataFrame:
    c = clean_booking_requests(rq.book_requests(api_requests))
    return c.select("request_id", "showtime_id", "seat_ids", "method", F.col("form_reason").alias("reason"))


def customer_ids(t: Tables) -> DataFrame:
    """user_id of every customer account (role_id 2)."""
    return t.users.filter(F.col("role_id") == config.ROLE_CUSTOMER).select(F.col("id").alias("user_id"))


def bookable_shows(t: Tables) -> DataFrame:
    """Scheduled shows whose movie and screen exist: showtime_id, screen_id, starts_at, base_price."""
    movies = t.movies.select(F.col("id").alias("movie_id"))
    screens = t.screens.select(F.col("id").alias("screen_id"))
    return (
        t.showtimes.filter(F.col("status") == "scheduled")
        .join(movies, "movie_id", "left_semi").join(screens, "screen_id", "left_semi")
        .select(F.col("id").alias("showtime_id"), "screen_id", show_start().alias("starts_at"), "base_price")
    )


def eligibility(t: Tables, cleaned: DataFrame) -> DataFrame:
    """Cleaned booking requests with their full pre-seat reason and the show's screen.

    Checks in order: caller is a customer; the form rules; the show is
    scheduled, strictly in the future and its movie and screen exist; every
    seat exists, is active and sits on the show's screen.
    """
    customers = customer_ids(t).withColumn("is_customer", F.lit(True))
    shows = bookable_shows(t)
    all_shows = t.showtimes.select(F.col("id").alias("showtime_id"), F.col("screen_id").alias("show_screen"))
    seats = t.seats.filter(F.col("is_active")).select(F.col("id").alias("seat_id"),
                                                       F.col("screen_id").alias("seat_screen"))
    with_screen = cleaned.join(all_shows, "showtime_id", "left")
    seat_ok = (
        with_screen.select("request_id", "show_screen", F.explode("seat_ids").alias("seat_id"))
        .join(seats, "seat_id", "left")
        .groupBy("request_id")
        .agg(F.count_if(F.col("seat_screen") == F.col("show_screen")).alias("valid_seats"))
    )
    r = (
        with_screen.join(customers, "user_id", "left")
        .join(shows, "showtime_id", "left")
        .join(seat_ok, "request_id", "left")
    )
    # The caller's role, then the form's own reason, then the show and the seats.
    reason = F.coalesce(
        first_reason((F.col("is_customer").isNull(), "not_customer")),
        F.col("form_reason"),
        first_reason(
            (F.col("starts_at").isNull() | ~(F.col("starts_at") > F.col("ts")), "showtime_unavailable"),
            (F.coalesce("valid_seats", F.lit(0)) != F.size("seat_ids"), "invalid_seats"),
        ),
    )
    return r.withColumn("reason", reason).withColumn("screen_id", F.col("show_screen"))


def booking_eligibility(t: Tables, api_requests: DataFrame) -> DataFrame:
    e = eligibility(t, clean_booking_requests(rq.book_requests(api_requests)))
    return e.select("request_id", "reason", "screen_id")


def seat_conflicts(t: Tables, cleaned: DataFrame) -> DataFrame:
    """Requests naming seats already sold for their show, with those seats listed."""
    sold = t.booking_items.select("showtime_id", "seat_id").dropDuplicates()
    return (
        cleaned.select("request_id", "showtime_id", F.explode("seat_ids").alias("seat_id"))
        .join(sold, ["showtime_id", "seat_id"], "left_semi")
        .groupBy("request_id", "showtime_id")
        .agg(F.sort_array(F.collect_set("seat_id")).alias("taken"))
    )


# ---------------------------------------------------------------- schedule

def schedule_conflicts(t: Tables, api_requests: DataFrame) -> DataFrame:
    """Proposed shows whose screen, date and start are held by a scheduled show."""
    req = rq.showtime_requests(api_requests).select(
        "request_id", "screen_id", "show_date", pad_start_time("start_time").alias("start_time"))
    stored = t.showtimes.filter(F.col("status") == "scheduled").select(
        F.col("id").alias("sid"), F.col("movie_id"), F.col("screen_id"),
        F.date_format("show_date", "yyyy-MM-dd").alias("show_date"), "start_time")
    held = stored.groupBy("screen_id", "show_date", "start_time").agg(
        F.min(F.struct("sid", "movie_id")).alias("first"))
    movies = t.movies.select(F.col("id").alias("movie_id"), F.col("title").alias("occupying_title"))
    return (
        req.join(held, ["screen_id", "show_date", "start_time"])
        .select("request_id", "screen_id", "show_date", "start_time",
                F.col("first.sid").alias("occupied_by"), F.col("first.movie_id").alias("movie_id"))
        .join(movies, "movie_id", "left")
        .select("request_id", "screen_id", "show_date", "start_time", "occupied_by", "occupying_title")
    )




def validation_report(t: Tables, api_requests: DataFrame) -> DataFrame:
    """Counts of stateless outcomes per request kind and reason."""
    book = booking_eligibility(t, api_requests).select("request_id", "reason")
    movies = validate_movies(api_requests).select("request_id", "reason")
    reasons = book.unionByName(movies)
    env = rq.read_requests(api_requests).select("request_id", "kind", "user_id")
    return (
        env.join(reasons, "request_id")
        .groupBy("kind", F.coalesce("reason", F.lit("ok")).alias("reason"))
        .agg(F.count_distinct("request_id").cast("bigint").alias("requests"),
             F.count_distinct("user_id").cast("bigint").alias("users"))
    )

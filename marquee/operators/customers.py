"""Customer reads: account lookup, booking history and tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import config
from marquee.functions.text import clean_text, is_blank
from marquee.sources.tables import Tables


def role_name(role_id) -> F.Column:
    expr = None
    for rid, name in config.ROLE_NAMES.items():
        expr = F.when(role_id == rid, F.lit(name)) if expr is None else expr.when(role_id == rid, F.lit(name))
    return expr


def normalised_email(c) -> F.Column:
    return F.lower(clean_text(c))


def user_lookup(t: Tables, emails: DataFrame) -> DataFrame:
    """Safe account fields for every existing user whose email matches a key.

    `emails` holds an `email` column; keys are trimmed and lower-cased, blank
    ones skipped and repeats counted once. Passwords and activity flags are
    never returned.
    """
    keys = (
        emails.filter(~is_blank("email"))
        .select(normalised_email("email").alias("email_key")).dropDuplicates()
    )
    users = t.users.select(
        F.col("id").alias("user_id"), "first_name", "last_name", "email", "phone",
        role_name(F.col("role_id")).alias("role"), F.lower("email").alias("email_key"))
    return keys.join(users, "email_key").select(
        "email_key", "user_id", "first_name", "last_name", "email", "phone", "role")


def user_lookup_by_id(t: Tables, ids: DataFrame) -> DataFrame:
    """Safe account fields for the user ids in `ids` (a `user_id` column); unknown ids give no row."""
    keys = ids.select("user_id").dropDuplicates()
    users = t.users.select(
        F.col("id").alias("user_id"), "first_name", "last_name", "email", "phone",
        role_name(F.col("role_id")).alias("role"))
    return keys.join(users, "user_id")


def seat_labels_per_booking(t: Tables) -> DataFrame:
    """booking_id, seats: distinct labels like `A2, A10` in row then number order.

    Items whose seat is missing are skipped. A booking holds at most ten
    seats, so each collected list is tiny.
    """
    seats = t.seats.select(F.col("id").alias("seat_id"), "row_label", "seat_number")
    labels = F.array_sort(F.collect_set(F.struct("row_label", "seat_number")))
    return (
        t.booking_items.select("booking_id", "seat_id").join(seats, "seat_id")
        .groupBy("booking_id").agg(labels.alias("l"))
        .select("booking_id", F.array_join(F.transform(
            "l", lambda x: F.concat(x["row_label"], x["seat_number"].cast("string"))), ", ").alias("seats"))
    )


HISTORY_COLUMNS = [
    "booking_id", "user_id", "reference", "total_amount", "status", "created_at", "cancelled_at", "movie_id",
    "title", "poster_url", "show_date", "start_time", "screen_name", "screen_type", "payment_method",
    "payment_status", "transaction_reference", "seats",
]


def booking_history(t: Tables) -> DataFrame:
    """One row per booking with movie, show, screen, payment and seat labels."""
    shows = t.showtimes.select(F.col("id").alias("showtime_id"), "movie_id", "screen_id", "show_date", "start_time")
    movies = t.movies.select(F.col("id").alias("movie_id"), "title", "poster_url")
    screens = t.screens.select(F.col("id").alias("screen_id"), F.col("name").alias("screen_name"), "screen_type")
    payments = t.payments.select(
        "booking_id", F.col("method").alias("payment_method"), F.col("status").alias("payment_status"),
        "transaction_reference")
    b = t.bookings.select(F.col("id").alias("booking_id"), "user_id", "showtime_id", "reference", "total_amount",
                          "status", "created_at", "cancelled_at")
    return (
        b.join(shows, "showtime_id").join(movies, "movie_id").join(screens, "screen_id")
        .join(payments, "booking_id", "left")
        .join(seat_labels_per_booking(t), "booking_id", "left")
        .select(*HISTORY_COLUMNS)
    )


def booking_history_sorted(t: Tables) -> DataFrame:
    return booking_history(t).orderBy("user_id", F.desc("created_at"), F.desc("booking_id"))


BOOKING_HISTORY_SQL = """
SELECT b.id AS booking_id, b.user_id, b.reference, b.total_amount, b.status, b.created_at, b.cancelled_at,
       s.movie_id, m.title, m.poster_url, s.show_date, s.start_time, sc.name AS screen_name, sc.screen_type,
       p.method AS payment_method, p.status AS payment_status, p.transaction_reference, l.seats
FROM bookings b
JOIN showtimes s ON s.id = b.showtime_id
JOIN movies m ON m.id = s.movie_id
JOIN screens sc ON sc.id = s.screen_id
LEFT JOIN payments p ON p.booking_id = b.id
LEFT JOIN (SELECT booking_id, string_agg(label, ', ' ORDER BY row_label, seat_number) AS seats
           FROM (SELECT DISTINCT i.booking_id, se.row_label, se.seat_number,
                        se.row_label || CAST(se.seat_number AS VARCHAR) AS label
                 FROM booking_items i JOIN seats se ON se.id = i.seat_id)
           GROUP BY booking_id) l ON l.booking_id = b.id
"""


def booking_ticket(t: Tables, keys: DataFrame) -> DataFrame:
    """Ticket lookup for (booking_id, user_id) pairs; another user's booking is not found."""
    k = keys.filter(F.col("user_id").isNotNull()).select("booking_id", "user_id").dropDuplicates()
    asked = k.select("booking_id")
    only_asked = t.replace(
        bookings=t.bookings.join(asked.withColumnRenamed("booking_id", "id"), "id", "left_semi"),
        booking_items=t.booking_items.join(asked, "booking_id", "left_semi"),
        payments=t.payments.join(asked, "booking_id", "left_semi"))
    h = booking_history(only_asked).select("booking_id", "user_id", "reference", "status", "total_amount", "seats") \
        .withColumn("found", F.lit(True))
    return k.join(h, ["booking_id", "user_id"], "left").select(
        "booking_id", "user_id", F.coalesce("found", F.lit(False)).alias("found"),
        "reference", "status", "total_amount", "seats")

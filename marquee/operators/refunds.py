"""Cancelled sales: what was refunded, what still may be, and calling off shows of closed screens."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee import config
from marquee.functions.money import micros_between, show_start, ts_literal
from marquee.operators.changes import ChangeResult
from marquee.sources.tables import Tables


def _no_money(type_name: str) -> Column:
    return F.lit("0.00").cast(type_name)


def refund_liability(t: Tables, as_of: dt.datetime = config.SNAPSHOT_AS_OF) -> DataFrame:
    """Per show date: money refunded, and money customers can still claim by cancelling in time."""
    shows = t.showtimes.select(F.col("id").alias("showtime_id"), "show_date", show_start().alias("starts_at"))
    bookings = t.bookings.select(F.col("id").alias("booking_id"), "showtime_id",
                                 F.col("status").alias("booking_status"))
    open_until = ts_literal(as_of + dt.timedelta(hours=config.CANCEL_CUTOFF_HOURS))
    claimable = ((F.col("status") == "paid") & (F.col("booking_status") == "confirmed")
                 & (F.col("starts_at") > open_until))
    per_date = t.payments.select("booking_id", "status", "amount").join(bookings, "booking_id").join(
        shows, "showtime_id").groupBy("show_date").agg(
        F.sum(F.when(F.col("status") == "refunded", F.col("amount"))).alias("refunded"),
        F.sum(F.when(claimable, F.col("amount"))).alias("refundable"),
        F.count_if(claimable).alias("refundable_bookings"))
    return t.showtimes.select("show_date").distinct().join(per_date, "show_date", "left").select(
        "show_date",
        F.coalesce("refunded", _no_money("decimal(22,2)")).alias("refunded"),
        F.coalesce("refundable", _no_money("decimal(22,2)")).alias("refundable"),
        F.coalesce("refundable_bookings", F.lit(0)).cast("bigint").alias("refundable_bookings"))


REFUND_LIABILITY_SQL = """
SELECT s.show_date,
       COALESCE(SUM(p.amount) FILTER (p.status = 'refunded'), 0)::DECIMAL(22,2) AS refunded,
       COALESCE(SUM(p.amount) FILTER (p.status = 'paid' AND b.status = 'confirmed'
           AND s.show_date + s.start_time::TIME > TIMESTAMP '2027-01-10 12:00:00'), 0)::DECIMAL(22,2) AS refundable,
       COUNT(*) FILTER (p.status = 'paid' AND b.status = 'confirmed'
           AND s.show_date + s.start_time::TIME > TIMESTAMP '2027-01-10 12:00:00')::BIGINT AS refundable_bookings
FROM showtimes s
LEFT JOIN bookings b ON b.showtime_id = s.id
LEFT JOIN payments p ON p.booking_id = b.id
GROUP BY s.show_date
"""


def cancellation_patterns(t: Tables) -> DataFrame:
    """Cancellations per movie, screen type and whole hours left before the show, with their share of bookings.

    Bookings are first counted per hour; the totals per movie and screen type are then taken over those few rows.
    """
    shows = t.showtimes.select(F.col("id").alias("showtime_id"), "movie_id", "screen_id",
                               show_start().alias("starts_at"))
    screens = t.screens.select(F.col("id").alias("screen_id"), "screen_type")
    cancelled = F.col("status") == "cancelled"
    per_hour = (
        t.bookings.select("showtime_id", "status", "cancelled_at", "total_amount")
        .join(shows, "showtime_id").join(screens, "screen_id")
        .withColumn("hours_before", F.when(cancelled, F.floor(micros_between("cancelled_at", "starts_at") / 3_600_000_000)))
        .groupBy("movie_id", "screen_type", "hours_before")
        .agg(F.count_if(cancelled).alias("cancellations"),
             F.sum(F.when(cancelled, F.col("total_amount"))).alias("amount"),
             F.count(F.lit(1)).alias("n"))
    )
    bookings = F.sum("n").over(Window.partitionBy("movie_id", "screen_type"))
    return per_hour.withColumn("bookings", bookings).where("cancellations > 0").select(
        "movie_id", "screen_type", "hours_before", "cancellations", "amount", "bookings",
        (F.col("cancellations") / F.col("bookings")).alias("share"))


CANCELLATION_PATTERNS_SQL = """
WITH b AS (
    SELECT s.movie_id, sc.screen_type, b.status, b.total_amount,
           FLOOR(EPOCH_US(s.show_date + s.start_time::TIME - b.cancelled_at) / 3600e6)::BIGINT AS hours_before
    FROM bookings b JOIN showtimes s ON s.id = b.showtime_id JOIN screens sc ON sc.id = s.screen_id),
totals AS (SELECT movie_id, screen_type, COUNT(*) AS bookings FROM b GROUP BY ALL)
SELECT movie_id, screen_type, hours_before, COUNT(*)::BIGINT AS cancellations,
       SUM(total_amount)::DECIMAL(22,2) AS amount, ANY_VALUE(bookings)::BIGINT AS bookings,
       COUNT(*)::DOUBLE / ANY_VALUE(bookings) AS share
FROM b JOIN totals USING (movie_id, screen_type)
WHERE status = 'cancelled'
GROUP BY movie_id, screen_type, hours_before
"""


def _coming_on_closed_screens(t: Tables, as_of: dt.datetime) -> DataFrame:
    closed = t.screens.where(~F.col("is_active")).select(F.col("id").alias("screen_id"))
    coming = t.showtimes.where((F.col("status") == "scheduled") & (show_start() > ts_literal(as_of)))
    return coming.join(closed, "screen_id", "left_semi").select(F.col("id").alias("showtime_id"))


def customers_to_tell(t: Tables, as_of: dt.datetime = config.SNAPSHOT_AS_OF) -> DataFrame:
    """Confirmed bookings of coming shows on closed screens, with the customer's contacts and the refund due."""
    called_off = t.bookings.where("status = 'confirmed'").join(
        _coming_on_closed_screens(t, as_of), "showtime_id", "left_semi").select(
        F.col("id").alias("booking_id"), "showtime_id", "user_id")
    paid = t.payments.where("status = 'paid'").select("booking_id", "amount")
    contacts = t.users.select(F.col("id").alias("user_id"), "email", "phone")
    return called_off.join(paid, "booking_id", "left").join(contacts, "user_id", "left").select(
        "booking_id", "showtime_id", "user_id", "email", "phone",
        F.coalesce("amount", _no_money("decimal(12,2)")).alias("refund"))


def call_off_shows(t: Tables, told: DataFrame, as_of: dt.datetime = config.SNAPSHOT_AS_OF) -> ChangeResult:
    """Cancel coming shows of closed screens and the bookings in `told` (see `customers_to_tell`).

    The shows take status cancelled whether booked or not. Bookings are cancelled as of `as_of`, their seats
    released and their payments refunded; amounts stay. The customers' two-hour limit does not apply.
    """
    shows = _coming_on_closed_screens(t, as_of).select(F.col("showtime_id").alias("id"), F.lit(True).alias("off"))
    gone = told.select("booking_id", F.lit(True).alias("off"))
    showtimes = t.showtimes.join(shows, "id", "left").withColumn(
        "status", F.when(F.col("off"), "cancelled").otherwise(F.col("status")))
    bookings = t.bookings.join(gone.withColumnRenamed("booking_id", "id"), "id", "left").withColumns({
        "status": F.when(F.col("off"), "cancelled").otherwise(F.col("status")),
        "cancelled_at": F.when(F.col("off"), ts_literal(as_of)).otherwise(F.col("cancelled_at"))})
    payments = t.payments.join(gone, "booking_id", "left").withColumn(
        "status", F.when(F.col("off") & (F.col("status") == "paid"), "refunded").otherwise(F.col("status")))
    return ChangeResult(told, {
        "showtimes": showtimes.select(t.showtimes.columns),
        "bookings": bookings.select(t.bookings.columns),
        "booking_items": t.booking_items.join(gone, "booking_id", "left_anti").select(t.booking_items.columns),
        "payments": payments.select(t.payments.columns),
    })

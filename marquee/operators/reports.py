"""Occupancy, revenue and customer reports for the box office and admins.

Aggregates are always taken on the narrow child table first (items per
show, bookings per user) and joined to the wide parents afterwards, so the
shuffles carry one row per key rather than one row per sold seat.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import config
from marquee.functions.money import date_literal, occupancy_pct, show_start, ts_literal
from marquee.sources.tables import Tables


def sold_seats_per_show(booking_items: DataFrame) -> DataFrame:
    """showtime_id, booked_seats: the number of item rows per show."""
    return booking_items.groupBy("showtime_id").agg(F.count(F.lit(1)).alias("booked_seats"))


def _scheduled_shows(t: Tables) -> DataFrame:
    """Scheduled shows whose movie and screen exist, with the screen's capacity."""
    shows = t.showtimes.filter(F.col("status") == "scheduled")
    movies = t.movies.select(F.col("id").alias("movie_id"), "title")
    screens = t.screens.select(F.col("id").alias("screen_id"), F.col("name").alias("screen_name"),
                               "total_seats", "screen_type")
    return shows.join(movies, "movie_id").join(screens, "screen_id")


def showtime_occupancy(t: Tables, day: dt.date = config.SNAPSHOT_DAY) -> DataFrame:
    """How full each scheduled show of one day is.

    Only the day's items are aggregated: items are semi-joined to the day's
    shows before the count, so the shuffle carries today's sold seats only.
    """
    shows = _scheduled_shows(t).filter(F.col("show_date") == date_literal(day))
    items = t.booking_items.join(shows.select(F.col("id").alias("showtime_id")), "showtime_id", "left_semi")
    counts = sold_seats_per_show(items)
    return (
        shows.join(counts, shows["id"] == counts["showtime_id"], "left")
        .select(
            shows["id"].alias("showtime_id"), "title", "screen_name", "start_time", "base_price",
            F.coalesce("booked_seats", F.lit(0)).cast("bigint").alias("booked_seats"),
            "total_seats",
        )
        .withColumn("occupancy_pct", occupancy_pct("booked_seats", "total_seats"))
        .orderBy("start_time", "screen_name", "showtime_id")
    )


SHOWTIME_OCCUPANCY_SQL = """
SELECT s.id AS showtime_id, m.title, sc.name AS screen_name, s.start_time, s.base_price,
       COALESCE(c.n, 0)::BIGINT AS booked_seats, sc.total_seats,
       CASE WHEN sc.total_seats = 0 THEN 0
            ELSE FLOOR(COALESCE(c.n, 0)::DOUBLE / sc.total_seats * 100 + 0.5) END::BIGINT AS occupancy_pct
FROM showtimes s
JOIN movies m ON m.id = s.movie_id
JOIN screens sc ON sc.id = s.screen_id
LEFT JOIN (SELECT showtime_id, COUNT(*) AS n FROM booking_items GROUP BY showtime_id) c ON c.showtime_id = s.id
WHERE s.show_date = DATE '2027-01-10' AND s.status = 'scheduled'
"""


def occupancy_history(t: Tables) -> DataFrame:
    """Occupancy of every scheduled show on every date."""
    shows = _scheduled_shows(t)
    counts = sold_seats_per_show(t.booking_items)
    return (
        shows.join(counts, shows["id"] == counts["showtime_id"], "left")
        .select(
            shows["id"].alias("showtime_id"), "show_date", "movie_id", shows["screen_id"],
            F.coalesce("booked_seats", F.lit(0)).cast("bigint").alias("booked_seats"), "total_seats",
        )
        .withColumn("occupancy_pct", occupancy_pct("booked_seats", "total_seats"))
    )


OCCUPANCY_HISTORY_SQL = """
SELECT s.id AS showtime_id, s.show_date, s.movie_id, s.screen_id,
       COALESCE(c.n, 0)::BIGINT AS booked_seats, sc.total_seats,
       CASE WHEN sc.total_seats = 0 THEN 0
            ELSE FLOOR(COALESCE(c.n, 0)::DOUBLE / sc.total_seats * 100 + 0.5) END::BIGINT AS occupancy_pct
FROM showtimes s
JOIN movies m ON m.id = s.movie_id
JOIN screens sc ON sc.id = s.screen_id
LEFT JOIN (SELECT showtime_id, COUNT(*) AS n FROM booking_items GROUP BY showtime_id) c ON c.showtime_id = s.id
WHERE s.status = 'scheduled'
"""


def dashboard_summary(t: Tables, day: dt.date = config.SNAPSHOT_DAY) -> DataFrame:
    """One row of headline counts.

    Each table is scanned once into a one-row conditional aggregate; the
    four partial rows are stacked and summed, so no join is needed.
    """
    zero = F.lit(0).cast("bigint")
    no_money = F.lit(0).cast("decimal(22,2)")

    def part(df: DataFrame, **cols) -> DataFrame:
        names = ["movies", "users", "bookings", "pending_feedback", "today_revenue"]
        return df.agg(*[cols.get(n, no_money if n == "today_revenue" else zero).alias(n) for n in names])

    confirmed = F.col("status") == "confirmed"
    today = F.to_date("created_at") == date_literal(day)
    stacked = (
        part(t.movies, movies=F.count(F.lit(1)))
        .unionByName(part(t.users, users=F.count_if(F.col("role_id") == config.ROLE_CUSTOMER).cast("bigint")))
        .unionByName(part(
            t.bookings,
            bookings=F.count_if(confirmed).cast("bigint"),
            today_revenue=F.coalesce(F.sum(F.when(confirmed & today, F.col("total_amount"))), F.lit(0))
            .cast("decimal(22,2)"),
        ))
        .unionByName(part(t.feedback, pending_feedback=F.count_if(F.col("status") == "pending").cast("bigint")))
    )
    return stacked.agg(
        F.sum("movies").cast("bigint").alias("movies"),
        F.sum("users").cast("bigint").alias("users"),
        F.sum("bookings").cast("bigint").alias("bookings"),
        F.sum("pending_feedback").cast("bigint").alias("pending_feedback"),
        F.sum("today_revenue").cast("decimal(22,2)").alias("today_revenue"),
    )


DASHBOARD_SUMMARY_SQL = """
SELECT (SELECT COUNT(*) FROM movies)::BIGINT AS movies,
       (SELECT COUNT(*) FROM users WHERE role_id = 2)::BIGINT AS users,
       (SELECT COUNT(*) FROM bookings WHERE status = 'confirmed')::BIGINT AS bookings,
       (SELECT COUNT(*) FROM feedback WHERE status = 'pending')::BIGINT AS pending_feedback,
       (SELECT COALESCE(SUM(total_amount), 0) FROM bookings
         WHERE status = 'confirmed' AND CAST(created_at AS DATE) = DATE '2027-01-10')::DECIMAL(22,2) AS today_revenue
"""


def customer_spend(t: Tables) -> DataFrame:
    """Every customer account with booking count (any status) and confirmed spend."""
    per_user = t.bookings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("booking_count"),
        F.sum(F.when(F.col("status") == "confirmed", F.col("total_amount"))).alias("spent"),
    )
    users = t.users.filter(F.col("role_id") == config.ROLE_CUSTOMER)
    return (
        users.join(per_user, users["id"] == per_user["user_id"], "left")
        .select(
            users["id"].alias("user_id"), "first_name", "last_name", "email", "phone", "is_active", "created_at",
            F.lit("user").alias("role"),
            F.coalesce("booking_count", F.lit(0)).cast("bigint").alias("booking_count"),
            F.coalesce("spent", F.lit(0)).cast("decimal(22,2)").alias("total_spent"),
        )
        .orderBy(F.desc("created_at"), F.desc("user_id"))
    )


CUSTOMER_SPEND_SQL = """
SELECT u.id AS user_id, u.first_name, u.last_name, u.email, u.phone, u.is_active, u.created_at,
       'user' AS role, COALESCE(b.n, 0)::BIGINT AS booking_count,
       COALESCE(b.spent, 0)::DECIMAL(22,2) AS total_spent
FROM users u
LEFT JOIN (SELECT user_id, COUNT(*) AS n,
                  SUM(CASE WHEN status = 'confirmed' THEN total_amount END) AS spent
           FROM bookings GROUP BY user_id) b ON b.user_id = u.id
WHERE u.role_id = 2
"""


def daily_revenue(t: Tables) -> DataFrame:
    """Takings and refunds per booking creation date."""
    refunds = (
        t.payments.filter(F.col("status") == "refunded")
        .groupBy("booking_id").agg(F.sum("amount").alias("refund"))
    )
    b = t.bookings.join(refunds, t.bookings["id"] == refunds["booking_id"], "left")
    confirmed = F.col("status") == "confirmed"
    cancelled = F.col("status") == "cancelled"
    return (
        b.groupBy(F.to_date("created_at").alias("sale_date"))
        .agg(
            F.count_if(confirmed).cast("bigint").alias("confirmed_bookings"),
            F.coalesce(F.sum(F.when(confirmed, F.col("total_amount"))), F.lit(0)).cast("decimal(22,2)")
            .alias("revenue"),
            F.count_if(cancelled).cast("bigint").alias("cancelled_bookings"),
            F.coalesce(F.sum(F.when(cancelled, F.col("refund"))), F.lit(0)).cast("decimal(22,2)").alias("refunded"),
        )
    )


DAILY_REVENUE_SQL = """
SELECT CAST(b.created_at AS DATE) AS sale_date,
       COUNT(*) FILTER (WHERE b.status = 'confirmed')::BIGINT AS confirmed_bookings,
       COALESCE(SUM(b.total_amount) FILTER (WHERE b.status = 'confirmed'), 0)::DECIMAL(22,2) AS revenue,
       COUNT(*) FILTER (WHERE b.status = 'cancelled')::BIGINT AS cancelled_bookings,
       COALESCE(SUM(r.refund) FILTER (WHERE b.status = 'cancelled'), 0)::DECIMAL(22,2) AS refunded
FROM bookings b
LEFT JOIN (SELECT booking_id, SUM(amount) AS refund FROM payments WHERE status = 'refunded'
           GROUP BY booking_id) r ON r.booking_id = b.id
GROUP BY 1
"""


def movie_sales_summary(t: Tables) -> DataFrame:
    """Per movie: scheduled shows, tickets sold, bookings by status and gross takings."""
    shows = t.showtimes.select(F.col("id").alias("showtime_id"), "movie_id", "status")
    per_show_items = sold_seats_per_show(t.booking_items)
    per_show_bookings = t.bookings.groupBy("showtime_id").agg(
        F.count_if(F.col("status") == "confirmed").alias("confirmed"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled"),
        F.sum(F.when(F.col("status") == "confirmed", F.col("total_amount"))).alias("gross"),
    )
    per_show = (
        shows.join(per_show_items, "showtime_id", "left").join(per_show_bookings, "showtime_id", "left")
        .groupBy("movie_id")
        .agg(
            F.count_if(F.col("status") == "scheduled").alias("scheduled_shows"),
            F.sum("booked_seats").alias("tickets_sold"),
            F.sum("confirmed").alias("confirmed_bookings"),
            F.sum("cancelled").alias("cancelled_bookings"),
            F.sum("gross").alias("gross"),
        )
    )
    movies = t.movies.select(F.col("id").alias("movie_id"), "title")
    zero = F.lit(0).cast("bigint")
    return movies.join(per_show, "movie_id", "left").select(
        "movie_id", "title",
        F.coalesce(F.col("scheduled_shows").cast("bigint"), zero).alias("scheduled_shows"),
        F.coalesce(F.col("tickets_sold").cast("bigint"), zero).alias("tickets_sold"),
        F.coalesce(F.col("confirmed_bookings").cast("bigint"), zero).alias("confirmed_bookings"),
        F.coalesce(F.col("cancelled_bookings").cast("bigint"), zero).alias("cancelled_bookings"),
        F.coalesce("gross", F.lit(0)).cast("decimal(22,2)").alias("gross"),
    )


MOVIE_SALES_SUMMARY_SQL = """
SELECT m.id AS movie_id, m.title,
       (SELECT COUNT(*) FROM showtimes s WHERE s.movie_id = m.id AND s.status = 'scheduled')::BIGINT
         AS scheduled_shows,
       (SELECT COUNT(*) FROM booking_items i JOIN showtimes s ON s.id = i.showtime_id
         WHERE s.movie_id = m.id)::BIGINT AS tickets_sold,
       (SELECT COUNT(*) FROM bookings b JOIN showtimes s ON s.id = b.showtime_id
         WHERE s.movie_id = m.id AND b.status = 'confirmed')::BIGINT AS confirmed_bookings,
       (SELECT COUNT(*) FROM bookings b JOIN showtimes s ON s.id = b.showtime_id
         WHERE s.movie_id = m.id AND b.status = 'cancelled')::BIGINT AS cancelled_bookings,
       COALESCE((SELECT SUM(b.total_amount) FROM bookings b JOIN showtimes s ON s.id = b.showtime_id
         WHERE s.movie_id = m.id AND b.status = 'confirmed'), 0)::DECIMAL(22,2) AS gross
FROM movies m
"""


def slot_occupancy_profile(t: Tables, as_of: dt.datetime = config.SNAPSHOT_AS_OF) -> DataFrame:
    """Typical fill by weekday, slot and screen type over shows that already started."""
    shows = t.showtimes.filter((F.col("status") == "scheduled") & (show_start() < ts_literal(as_of)))
    # A plain date bound beside the computed start lets the scan skip row groups.
    shows = shows.filter(F.col("show_date") <= date_literal(as_of.date()))
    screens = t.screens.select(F.col("id").alias("screen_id"), "screen_type", "total_seats")
    counts = sold_seats_per_show(t.booking_items)
    s = shows.join(screens, "screen_id").join(counts, shows["id"] == counts["showtime_id"], "left")
    return (
        s.groupBy(
            F.date_format("show_date", "EEE").alias("weekday"),
            F.substring("start_time", 1, 5).alias("slot"),
            "screen_type",
        )
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("shows"),
            F.coalesce(F.sum("booked_seats"), F.lit(0)).cast("bigint").alias("sold"),
            F.coalesce(F.sum("total_seats"), F.lit(0)).cast("bigint").alias("capacity"),
        )
        .withColumn("fill", F.when(F.col("capacity") != 0, F.col("sold") / F.col("capacity")).cast("double"))
    )


SLOT_OCCUPANCY_PROFILE_SQL = """
SELECT strftime(s.show_date, '%a') AS weekday, substr(s.start_time, 1, 5) AS slot, sc.screen_type,
       COUNT(*)::BIGINT AS shows, COALESCE(SUM(c.n), 0)::BIGINT AS sold,
       COALESCE(SUM(sc.total_seats), 0)::BIGINT AS capacity,
       CASE WHEN COALESCE(SUM(sc.total_seats), 0) <> 0
            THEN COALESCE(SUM(c.n), 0)::DOUBLE / SUM(sc.total_seats) END AS fill
FROM showtimes s
JOIN screens sc ON sc.id = s.screen_id
LEFT JOIN (SELECT showtime_id, COUNT(*) AS n FROM booking_items GROUP BY showtime_id) c ON c.showtime_id = s.id
WHERE s.status = 'scheduled'
  AND strptime(CAST(s.show_date AS VARCHAR) || ' ' || s.start_time, '%Y-%m-%d %H:%M:%S')
      < TIMESTAMP '2027-01-10 10:00:00'
GROUP BY 1, 2, 3
"""

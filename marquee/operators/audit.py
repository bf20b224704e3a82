"""Ledger reconciliation and table integrity counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import config
from marquee.operators.pricing import booking_totals
from marquee.sources.tables import Tables


def reconcile_ledger(t: Tables) -> DataFrame:
    """(booking_id, issue) for every booking whose payment, status, items or total break the rules.

    Payments and items are aggregated per booking first, so one row per
    booking carries every fact; the issues are an array of conditional
    labels exploded at the end.
    """
    b = t.bookings.select(F.col("id").alias("booking_id"), "status", "total_amount", "cancelled_at")
    pay = t.payments.join(b.select("booking_id", "total_amount"), "booking_id", "left").groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("n_pay"),
        F.count_if(F.col("amount") != F.col("total_amount")).alias("n_diff"),
        F.count_if(F.col("status") == "paid").alias("n_paid"),
        F.count_if(F.col("status") == "refunded").alias("n_refunded"),
    )
    items = t.booking_items.groupBy("booking_id").agg(F.count(F.lit(1)).alias("n_items"))
    totals = booking_totals(t).select("booking_id", "matches")
    r = b.join(pay, "booking_id", "left").join(items, "booking_id", "left").join(totals, "booking_id", "left")
    n_pay = F.coalesce("n_pay", F.lit(0))
    n_items = F.coalesce("n_items", F.lit(0))
    confirmed = F.col("status") == "confirmed"
    cancelled = F.col("status") == "cancelled"
    issues = F.array(
        F.when(n_pay == 0, F.lit("missing_payment")),
        F.when(n_pay > 1, F.lit("extra_payment")),
        F.when(F.coalesce("n_diff", F.lit(0)) > 0, F.lit("amount_mismatch")),
        F.when((confirmed & (F.coalesce("n_paid", F.lit(0)) == 0))
               | (cancelled & (F.coalesce("n_refunded", F.lit(0)) == 0)), F.lit("status_mismatch")),
        F.when(cancelled & (n_items > 0), F.lit("items_on_cancelled")),
        F.when(confirmed & (n_items == 0), F.lit("no_items")),
        F.when(confirmed & (n_items > 0) & (F.col("matches") == F.lit(False)), F.lit("total_mismatch")),
        F.when((cancelled & F.col("cancelled_at").isNull()) | (confirmed & F.col("cancelled_at").isNotNull()),
               F.lit("cancel_time")),
    )
    per_booking = r.select("booking_id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))
    orphans = t.payments.join(b, "booking_id", "left_anti").select(
        "booking_id", F.lit("orphan_payment").alias("issue"))
    return per_booking.unionByName(orphans).dropDuplicates()


RECONCILE_LEDGER_SQL = """
WITH b AS (SELECT * FROM bookings),
pay AS (SELECT p.booking_id, COUNT(*) AS n_pay,
               COUNT(*) FILTER (WHERE p.amount <> b.total_amount) AS n_diff,
               COUNT(*) FILTER (WHERE p.status = 'paid') AS n_paid,
               COUNT(*) FILTER (WHERE p.status = 'refunded') AS n_refunded
        FROM payments p LEFT JOIN b ON b.id = p.booking_id GROUP BY p.booking_id),
it AS (SELECT booking_id, COUNT(*) AS n_items FROM booking_items GROUP BY booking_id),
tot AS (SELECT i.booking_id, ROUND(SUM(s.base_price * se.price_multiplier) + 150, 2) AS charged
        FROM booking_items i JOIN seats se ON se.id = i.seat_id JOIN showtimes s ON s.id = i.showtime_id
        GROUP BY i.booking_id),
r AS (SELECT b.id AS booking_id, b.status, b.total_amount, b.cancelled_at, COALESCE(pay.n_pay, 0) AS n_pay,
             COALESCE(pay.n_diff, 0) AS n_diff, COALESCE(pay.n_paid, 0) AS n_paid,
             COALESCE(pay.n_refunded, 0) AS n_refunded, COALESCE(it.n_items, 0) AS n_items, tot.charged
      FROM b LEFT JOIN pay ON pay.booking_id = b.id LEFT JOIN it ON it.booking_id = b.id
      LEFT JOIN tot ON tot.booking_id = b.id)
SELECT DISTINCT booking_id, issue FROM (
  SELECT booking_id, 'missing_payment' AS issue FROM r WHERE n_pay = 0
  UNION ALL SELECT booking_id, 'extra_payment' FROM r WHERE n_pay > 1
  UNION ALL SELECT booking_id, 'amount_mismatch' FROM r WHERE n_diff > 0
  UNION ALL SELECT booking_id, 'status_mismatch' FROM r
    WHERE (status = 'confirmed' AND n_paid = 0) OR (status = 'cancelled' AND n_refunded = 0)
  UNION ALL SELECT booking_id, 'items_on_cancelled' FROM r WHERE status = 'cancelled' AND n_items > 0
  UNION ALL SELECT booking_id, 'no_items' FROM r WHERE status = 'confirmed' AND n_items = 0
  UNION ALL SELECT booking_id, 'total_mismatch' FROM r
    WHERE status = 'confirmed' AND n_items > 0 AND charged IS NOT NULL AND charged <> total_amount
  UNION ALL SELECT booking_id, 'cancel_time' FROM r
    WHERE (status = 'cancelled' AND cancelled_at IS NULL) OR (status = 'confirmed' AND cancelled_at IS NOT NULL)
  UNION ALL SELECT p.booking_id, 'orphan_payment' FROM payments p WHERE NOT EXISTS
    (SELECT 1 FROM bookings b WHERE b.id = p.booking_id))
"""

INTEGRITY_RULES = [
    "orphan_showtime_movie", "orphan_showtime_screen", "orphan_seat_screen", "orphan_booking_user",
    "orphan_booking_showtime", "orphan_item_booking", "orphan_item_seat", "orphan_feedback_user",
    "orphan_feedback_movie", "item_show_mismatch", "item_wrong_screen", "seat_sold_twice", "slot_clash",
    "duplicate_email", "bad_status", "bad_rating", "booking_by_admin",
]


def integrity_check(t: Tables) -> DataFrame:
    """Number of offending rows for each integrity rule; every rule always has a row."""
    def ids(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col("id").alias(name)).distinct()

    def count(rule: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
            F.lit(rule).alias("rule"), "violations")

    def beyond_first(rule: str, df: DataFrame, keys: list) -> DataFrame:
        per = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        return per.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("violations")).select(
            F.lit(rule).alias("rule"), "violations")

    movies, screens, users = ids(t.movies, "movie_id"), ids(t.screens, "screen_id"), ids(t.users, "user_id")
    shows, bookings, seats = ids(t.showtimes, "showtime_id"), ids(t.bookings, "booking_id"), ids(t.seats, "seat_id")
    st = t.showtimes
    statuses = [
        (t.movies, config.MOVIE_STATUSES), (t.showtimes, config.SHOWTIME_STATUSES),
        (t.bookings, config.BOOKING_STATUSES), (t.payments, config.PAYMENT_STATUSES),
        (t.feedback, config.FEEDBACK_STATUSES),
    ]
    bad = None
    for df, allowed in statuses:
        part = df.filter(~F.coalesce(F.col("status").isin(*allowed), F.lit(False))).select(F.lit(1).alias("x"))
        bad = part if bad is None else bad.unionByName(part)
    item_show = t.booking_items.select("booking_id", F.col("showtime_id").alias("item_show")).join(
        t.bookings.select(F.col("id").alias("booking_id"), "showtime_id"), "booking_id")
    wrong_screen = (
        t.booking_items.select("seat_id", "showtime_id")
        .join(t.seats.select(F.col("id").alias("seat_id"), F.col("screen_id").alias("seat_screen")), "seat_id")
        .join(st.select(F.col("id").alias("showtime_id"), "screen_id"), "showtime_id")
        .filter(F.col("seat_screen") != F.col("screen_id"))
    )
    admins = t.users.filter(F.col("role_id") == config.ROLE_ADMIN).select(F.col("id").alias("user_id"))
    parts = [
        count("orphan_showtime_movie", st.join(movies, "movie_id", "left_anti")),
        count("orphan_showtime_screen", st.join(screens, "screen_id", "left_anti")),
        count("orphan_seat_screen", t.seats.join(screens, "screen_id", "left_anti")),
        count("orphan_booking_user", t.bookings.join(users, "user_id", "left_anti")),
        count("orphan_booking_showtime", t.bookings.join(shows, "showtime_id", "left_anti")),
        count("orphan_item_booking", t.booking_items.join(bookings, "booking_id", "left_anti")),
        count("orphan_item_seat", t.booking_items.join(seats, "seat_id", "left_anti")),
        count("orphan_feedback_user", t.feedback.join(users, "user_id", "left_anti")),
        count("orphan_feedback_movie", t.feedback.join(movies, "movie_id", "left_anti")),
        count("item_show_mismatch", item_show.filter(F.col("item_show") != F.col("showtime_id"))),
        count("item_wrong_screen", wrong_screen),
        beyond_first("seat_sold_twice", t.booking_items, ["showtime_id", "seat_id"]),
        beyond_first("slot_clash", st.filter(F.col("status") == "scheduled"), ["screen_id", "show_date", "start_time"]),
        beyond_first("duplicate_email", t.users, [F.lower("email")]),
        count("bad_status", bad),
        count("bad_rating", t.feedback.filter(~F.coalesce(F.col("rating").between(1, 5), F.lit(False)))),
        count("booking_by_admin", t.bookings.join(admins, "user_id", "left_semi")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


INTEGRITY_CHECK_SQL = """
SELECT 'orphan_showtime_movie' AS rule, COUNT(*)::BIGINT AS violations FROM showtimes s
  WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.id = s.movie_id)
UNION ALL SELECT 'orphan_showtime_screen', COUNT(*) FROM showtimes s
  WHERE NOT EXISTS (SELECT 1 FROM screens x WHERE x.id = s.screen_id)
UNION ALL SELECT 'orphan_seat_screen', COUNT(*) FROM seats s
  WHERE NOT EXISTS (SELECT 1 FROM screens x WHERE x.id = s.screen_id)
UNION ALL SELECT 'orphan_booking_user', COUNT(*) FROM bookings b
  WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.id = b.user_id)
UNION ALL SELECT 'orphan_booking_showtime', COUNT(*) FROM bookings b
  WHERE NOT EXISTS (SELECT 1 FROM showtimes s WHERE s.id = b.showtime_id)
UNION ALL SELECT 'orphan_item_booking', COUNT(*) FROM booking_items i
  WHERE NOT EXISTS (SELECT 1 FROM bookings b WHERE b.id = i.booking_id)
UNION ALL SELECT 'orphan_item_seat', COUNT(*) FROM booking_items i
  WHERE NOT EXISTS (SELECT 1 FROM seats s WHERE s.id = i.seat_id)
UNION ALL SELECT 'orphan_feedback_user', COUNT(*) FROM feedback f
  WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.id = f.user_id)
UNION ALL SELECT 'orphan_feedback_movie', COUNT(*) FROM feedback f
  WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.id = f.movie_id)
UNION ALL SELECT 'item_show_mismatch', COUNT(*) FROM booking_items i JOIN bookings b ON b.id = i.booking_id
  WHERE i.showtime_id <> b.showtime_id
UNION ALL SELECT 'item_wrong_screen', COUNT(*) FROM booking_items i JOIN seats se ON se.id = i.seat_id
  JOIN showtimes s ON s.id = i.showtime_id WHERE se.screen_id <> s.screen_id
UNION ALL SELECT 'seat_sold_twice', COALESCE(SUM(n - 1), 0)::BIGINT FROM
  (SELECT COUNT(*) AS n FROM booking_items GROUP BY showtime_id, seat_id)
UNION ALL SELECT 'slot_clash', COALESCE(SUM(n - 1), 0)::BIGINT FROM
  (SELECT COUNT(*) AS n FROM showtimes WHERE status = 'scheduled' GROUP BY screen_id, show_date, start_time)
UNION ALL SELECT 'duplicate_email', COALESCE(SUM(n - 1), 0)::BIGINT FROM
  (SELECT COUNT(*) AS n FROM users GROUP BY lower(email))
UNION ALL SELECT 'bad_status', (
  (SELECT COUNT(*) FROM movies WHERE status IS NULL OR status NOT IN ('now_showing', 'upcoming', 'archived'))
  + (SELECT COUNT(*) FROM showtimes WHERE status IS NULL OR status NOT IN ('scheduled', 'cancelled'))
  + (SELECT COUNT(*) FROM bookings WHERE status IS NULL OR status NOT IN ('confirmed', 'cancelled'))
  + (SELECT COUNT(*) FROM payments WHERE status IS NULL OR status NOT IN ('paid', 'refunded'))
  + (SELECT COUNT(*) FROM feedback WHERE status IS NULL OR status NOT IN ('pending', 'approved', 'rejected')))::BIGINT
UNION ALL SELECT 'bad_rating', COUNT(*) FROM feedback WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5
UNION ALL SELECT 'booking_by_admin', COUNT(*) FROM bookings b JOIN users u ON u.id = b.user_id WHERE u.role_id = 1
"""

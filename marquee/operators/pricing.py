"""Booking charges and checkout quotes.

Two rounding rules exist side by side: a booking is charged the exact sum
of base price × multiplier plus the fee, rounded once; the checkout page
quotes the sum of per-seat prices that were each rounded first. Two premium
seats at 1000.05 are charged 2750.13 and quoted 2750.14. All arithmetic is
decimal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.money import booking_fee, charged_total, seat_price
from marquee.sources.tables import Tables


def item_products(t: Tables, items: DataFrame | None = None) -> DataFrame:
    """Items whose seat and show exist, with the exact base × multiplier product."""
    items = items if items is not None else t.booking_items
    seats = t.seats.select(F.col("id").alias("seat_id"), "price_multiplier")
    shows = t.showtimes.select(F.col("id").alias("showtime_id"), "base_price")
    return items.join(seats, "seat_id").join(shows, "showtime_id").withColumn(
        "product", F.col("base_price") * F.col("price_multiplier"))


def booking_totals(t: Tables) -> DataFrame:
    """Recomputed charge of every confirmed booking beside its stored total."""
    confirmed = t.bookings.filter(F.col("status") == "confirmed").select(
        F.col("id").alias("booking_id"), F.col("total_amount").alias("stored_total"))
    items = t.booking_items.join(confirmed, "booking_id", "left_semi")
    per = item_products(t, items).groupBy("booking_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("seat_count"),
        F.sum("product").alias("sum_products"),
    )
    return per.join(confirmed, "booking_id").select(
        "booking_id", "seat_count", charged_total("sum_products").alias("charged"), "stored_total",
        (charged_total("sum_products") == F.col("stored_total")).alias("matches"),
    )


BOOKING_TOTALS_SQL = """
SELECT b.id AS booking_id, COUNT(*)::BIGINT AS seat_count,
       ROUND(SUM(s.base_price * se.price_multiplier) + 150, 2)::DECIMAL(12,2) AS charged,
       b.total_amount AS stored_total,
       ROUND(SUM(s.base_price * se.price_multiplier) + 150, 2)::DECIMAL(12,2) = b.total_amount AS matches
FROM bookings b
JOIN booking_items i ON i.booking_id = b.id
JOIN seats se ON se.id = i.seat_id
JOIN showtimes s ON s.id = i.showtime_id
WHERE b.status = 'confirmed'
GROUP BY b.id, b.total_amount
"""


def checkout_quote(t: Tables, baskets: DataFrame) -> DataFrame:
    """Quote per basket as the checkout page shows it.

    `baskets` holds request_id, showtime_id and cleaned seat_ids. A basket
    seat counts when it is an active seat on the show's screen; sold seats
    still count. Each basket holds at most a few seats after cleaning, so
    the per-request lists are small.
    """
    shows = t.showtimes.select(F.col("id").alias("showtime_id"), "screen_id", "base_price")
    b = baskets.select("request_id", "showtime_id", "seat_ids").join(shows, "showtime_id")
    seats = t.seats.filter(F.col("is_active")).select(
        F.col("id").alias("seat_id"), "screen_id", "row_label", "seat_number", "price_multiplier")
    counted = (
        b.select("request_id", "screen_id", "base_price", F.explode("seat_ids").alias("seat_id"))
        .join(seats, ["seat_id", "screen_id"])
        .groupBy("request_id")
        .agg(
            F.count(F.lit(1)).alias("seat_count"),
            F.sort_array(F.collect_list(F.struct("row_label", "seat_number"))).alias("labels"),
            F.sum(seat_price("base_price", "price_multiplier")).alias("subtotal"),
        )
    )
    return (
        b.select("request_id").join(counted, "request_id", "left")
        .select(
            "request_id",
            F.coalesce("seat_count", F.lit(0)).cast("bigint").alias("seat_count"),
            F.when(F.size("labels") > 0, F.array_join(F.transform(
                "labels", lambda x: F.concat(x["row_label"], x["seat_number"].cast("string"))), ", ")
            ).alias("labels"),
            F.coalesce("subtotal", F.lit(0)).cast("decimal(22,2)").alias("subtotal"),
        )
        .withColumn("fee", F.when(F.col("seat_count") > 0, booking_fee()).otherwise(F.lit(0).cast("decimal(12,2)")))
        .withColumn("total", (F.col("subtotal") + F.col("fee")).cast("decimal(22,2)"))
    )

"""Money, time and percentage expressions shared by pricing and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee import config
from marquee.functions.text import col_of


def money(c: Column | str) -> Column:
    """Round half up to cents as decimal(12,2)."""
    return F.round(col_of(c), 2).cast("decimal(12,2)")


def seat_price(base_price: Column | str, multiplier: Column | str) -> Column:
    """Price of one seat: base price times multiplier, rounded half up to cents."""
    return money(col_of(base_price) * col_of(multiplier))


def booking_fee() -> Column:
    return F.lit(config.BOOKING_FEE).cast("decimal(12,2)")


def charged_total(sum_of_products: Column | str) -> Column:
    """Charge of a booking: exact sum of base × multiplier plus the fee, rounded once."""
    return money(col_of(sum_of_products) + booking_fee())


def occupancy_pct(booked: Column | str, total: Column | str) -> Column:
    """Whole-number fill: floor(booked / total × 100 + 0.5) in doubles, 0 for no capacity."""
    b = col_of(booked).cast("double")
    t = col_of(total)
    return (
        F.when(t.isNull() | (t == 0), F.lit(0).cast("bigint"))
        .otherwise(F.floor(b / t.cast("double") * F.lit(100.0) + F.lit(0.5)).cast("bigint"))
    )


def show_start(show_date: Column | str = "show_date", start_time: Column | str = "start_time") -> Column:
    """Start of a show as timestamp_ntz: its date plus its `HH:mm:ss` start time."""
    return F.try_to_timestamp(
        F.concat_ws(" ", F.date_format(col_of(show_date), "yyyy-MM-dd"), col_of(start_time)),
        F.lit("yyyy-MM-dd HH:mm:ss"),
    ).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from `start` to `end`, negative when `end` is earlier."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))


def ts_literal(value) -> Column:
    """A timestamp_ntz literal, immune to the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_literal(value) -> Column:
    return F.lit(value.strftime("%Y-%m-%d")).cast("date")

"""Seat maps, seat-level sales and demand against the seats still free.

A seat map multiplies shows by the seats of their screen (at most 780 per
screen). The join is keyed by screen; adaptive execution splits a screen
that carries an outsized share of shows, and sold seats join as one list per
showtime_id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee import config
from marquee.functions.money import seat_price, show_start, ts_literal
from marquee.sources.tables import Tables


def _with_sold(shows: DataFrame, booking_items: DataFrame) -> DataFrame:
    """Each show with the ids of its sold seats in `sold`; null if none is."""
    sold = booking_items.groupBy("showtime_id").agg(F.collect_set("seat_id").alias("sold"))
    return shows.join(sold, "showtime_id", "left")


def _is_sold(seat_id: Column) -> Column:
    return F.coalesce(F.array_contains("sold", seat_id), F.lit(False))


def _map_rows(t: Tables, shows: DataFrame | None = None) -> DataFrame:
    """One row per show and seat row: showtime_id, base_price, row_label and its active `seats` in number order.

    Seats are looked up among the sold ones of their show, so the show × seat product is never shuffled for it.
    """
    shows = (shows if shows is not None else t.showtimes).select(
        F.col("id").alias("showtime_id"), "screen_id", "base_price")
    rows = t.seats.where("is_active").groupBy("screen_id", "row_label").agg(F.sort_array(F.collect_list(F.struct(
        "seat_number", F.col("id").alias("seat_id"), "seat_type", "price_multiplier"))).alias("seats"))
    return _with_sold(shows, t.booking_items).join(rows, "screen_id").select(
        "showtime_id", "base_price", "row_label",
        F.transform("seats", lambda s: s.withField("is_booked", _is_sold(s["seat_id"]))).alias("seats"))


def _seats_of(map_rows: DataFrame) -> DataFrame:
    return map_rows.select("showtime_id", "base_price", "row_label", F.inline("seats")).select(
        "showtime_id", "seat_id", "row_label", "seat_number", "seat_type", "price_multiplier", "base_price",
        seat_price("base_price", "price_multiplier").alias("price"), "is_booked")


def seat_map(t: Tables, shows: DataFrame | None = None) -> DataFrame:
    """Each active seat of every show's screen with its price and sale state.

    `shows` may narrow the shows (any DataFrame with showtimes' columns);
    narrowing first keeps the show × seat product small.
    """
    return _seats_of(_map_rows(t, shows))


def seat_map_sorted(t: Tables) -> DataFrame:
    """The seat map by show, row and seat number; whole rows are sorted, and their seats are in order already."""
    return _seats_of(_map_rows(t).orderBy("showtime_id", "row_label"))


SEAT_MAP_SQL = """
SELECT s.id AS showtime_id, se.id AS seat_id, se.row_label, se.seat_number, se.seat_type, se.price_multiplier,
       s.base_price, ROUND(s.base_price * se.price_multiplier, 2)::DECIMAL(12,2) AS price,
       EXISTS (SELECT 1 FROM booking_items i WHERE i.showtime_id = s.id AND i.seat_id = se.id) AS is_booked
FROM showtimes s JOIN seats se ON se.screen_id = s.screen_id AND se.is_active
"""


def seat_rows(t: Tables) -> DataFrame:
    """The seat map grouped by row, seats in number order, with free seats counted.

    A row holds at most 30 seats, so each list is small.
    """
    return _map_rows(t).select(
        "showtime_id", "row_label",
        F.transform("seats", lambda s: F.struct(
            s["seat_id"].alias("seat_id"), s["seat_number"].alias("seat_number"), s["seat_type"].alias("seat_type"),
            seat_price(F.col("base_price"), s["price_multiplier"]).alias("price"),
            s["is_booked"].alias("is_booked"))).alias("seats"),
        F.size(F.filter("seats", lambda s: ~s["is_booked"])).cast("bigint").alias("free_count"))


def seat_rows_by_show(t: Tables) -> DataFrame:
    """showtime_id, rows: one map per show from row label to that row's seats in number order.

    Built from `seat_rows`, so each show's map holds at most 26 rows of at
    most 30 seats.
    """
    r = seat_rows(t)
    return r.groupBy("showtime_id").agg(
        F.map_from_entries(F.collect_list(F.struct("row_label", "seats"))).alias("rows"))


def seat_sales_heatmap(t: Tables) -> DataFrame:
    """How often each seat has sold across the shows of its screen."""
    sold = t.booking_items.groupBy("seat_id").agg(F.count(F.lit(1)).alias("times_sold"))
    shows = t.showtimes.filter(F.col("status") == "scheduled").groupBy("screen_id").agg(
        F.count(F.lit(1)).alias("shows_on_screen"))
    s = t.seats.select(F.col("id").alias("seat_id"), "screen_id", "row_label", "seat_number")
    return s.join(sold, "seat_id", "left").join(shows, "screen_id", "left").select(
        "seat_id", "screen_id", "row_label", "seat_number",
        F.coalesce("times_sold", F.lit(0)).cast("bigint").alias("times_sold"),
        F.coalesce("shows_on_screen", F.lit(0)).cast("bigint").alias("shows_on_screen"),
        F.when(F.col("shows_on_screen") > 0,
               F.coalesce("times_sold", F.lit(0)).cast("double") / F.col("shows_on_screen")).alias("sell_rate"),
    )


SEAT_SALES_HEATMAP_SQL = """
SELECT se.id AS seat_id, se.screen_id, se.row_label, se.seat_number,
       COALESCE(i.n, 0)::BIGINT AS times_sold, COALESCE(s.n, 0)::BIGINT AS shows_on_screen,
       CASE WHEN COALESCE(s.n, 0) > 0 THEN COALESCE(i.n, 0)::DOUBLE / s.n END AS sell_rate
FROM seats se
LEFT JOIN (SELECT seat_id, COUNT(*) AS n FROM booking_items GROUP BY seat_id) i ON i.seat_id = se.id
LEFT JOIN (SELECT screen_id, COUNT(*) AS n FROM showtimes WHERE status = 'scheduled' GROUP BY screen_id) s
  ON s.screen_id = se.screen_id
"""


def group_seating(t: Tables, as_of: dt.datetime = config.SNAPSHOT_AS_OF) -> DataFrame:
    """The longest block of free neighbouring seats of every bookable show, and its free seats without a neighbour.

    Each screen's layout is one row (780 seats at most), and so are each show's sold seats. A show's free seats are
    judged within its own row, in order: a block starts or ends where the seat beside it is no neighbour.
    """
    layout = t.seats.where("is_active").groupBy("screen_id").agg(F.sort_array(F.collect_list(
        F.struct("row_label", "seat_number", F.col("id").alias("seat_id")))).alias("layout"))
    movies = t.movies.select(F.col("id").alias("movie_id"))
    screens = t.screens.select(F.col("id").alias("screen_id"))
    shows = t.showtimes.where((F.col("status") == "scheduled") & (show_start() > ts_literal(as_of))).join(
        movies, "movie_id", "left_semi").join(screens, "screen_id", "left_semi").select(
        F.col("id").alias("showtime_id"), "screen_id")
    sold = t.booking_items.join(shows, "showtime_id", "left_semi")
    free = _with_sold(shows, sold).join(layout, "screen_id", "left").select("showtime_id", F.filter(
        F.coalesce("layout", F.array().cast(layout.schema["layout"].dataType)),
        lambda seat: ~_is_sold(seat["seat_id"])).alias("free"))

    def apart(left: Column, right: Column) -> Column:
        """Whether two seats, one after the other in order, belong to different blocks; the same number may come twice."""
        near = (left["row_label"] == right["row_label"]) & (right["seat_number"] - left["seat_number"] <= 1)
        return ~F.coalesce(near, F.lit(False))  # beyond either end there is no seat

    ends = free.select(
        "showtime_id",
        F.filter("free", lambda seat, i: apart(F.get("free", i - 1), seat)).alias("first"),
        F.filter("free", lambda seat, i: apart(seat, F.get("free", i + 1))).alias("last"))
    blocks = ends.select("showtime_id", F.zip_with("first", "last", lambda first, last: F.struct(
        (first["seat_number"] - last["seat_number"] - 1).alias("less"), first["row_label"].alias("row_label"),
        first["seat_number"].alias("first_seat"))).alias("blocks"))  # `less`: the size below zero, largest first
    return blocks.select(
        "showtime_id",
        F.aggregate("blocks", F.lit(0).cast("bigint"), lambda n, block: n - block["less"]).alias("free_seats"),
        F.size(F.filter("blocks", lambda block: block["less"] == -1)).cast("bigint").alias("single_seats"),
        F.array_min("blocks").alias("best"),
    ).select("showtime_id", "free_seats", "single_seats",
             F.coalesce(-F.col("best.less"), F.lit(0)).cast("bigint").alias("largest_block"),
             "best.row_label", "best.first_seat")


GROUP_SEATING_SQL = """
WITH shows AS (
    SELECT s.id AS showtime_id, s.screen_id FROM showtimes s
    WHERE s.status = 'scheduled' AND s.show_date + s.start_time::TIME > TIMESTAMP '2027-01-10 10:00:00'
      AND s.movie_id IN (SELECT id FROM movies) AND s.screen_id IN (SELECT id FROM screens)),
free AS (
    SELECT DISTINCT h.showtime_id, e.row_label, e.seat_number
    FROM shows h JOIN seats e ON e.screen_id = h.screen_id AND e.is_active
    WHERE NOT EXISTS (SELECT 1 FROM booking_items i WHERE i.showtime_id = h.showtime_id AND i.seat_id = e.id)),
numbered AS (
    SELECT *, seat_number - ROW_NUMBER() OVER (PARTITION BY showtime_id, row_label ORDER BY seat_number) AS block
    FROM free),
blocks AS (
    SELECT showtime_id, row_label, COUNT(*) AS size, MIN(seat_number) AS first_seat
    FROM numbered GROUP BY showtime_id, row_label, block),
best AS (
    SELECT *, SUM(size) OVER (PARTITION BY showtime_id) AS free_seats,
           COUNT(*) FILTER (size = 1) OVER (PARTITION BY showtime_id) AS single_seats
    FROM blocks
    QUALIFY ROW_NUMBER() OVER (PARTITION BY showtime_id ORDER BY size DESC, row_label, first_seat) = 1)
SELECT h.showtime_id, COALESCE(free_seats, 0)::BIGINT AS free_seats, COALESCE(single_seats, 0)::BIGINT AS single_seats,
       COALESCE(size, 0)::BIGINT AS largest_block, row_label, first_seat
FROM shows h LEFT JOIN best USING (showtime_id)
"""


def free_seats_per_show(t: Tables, shows: DataFrame) -> DataFrame:
    """showtime_id, free_seats: active seats of the screen without a stored sale.

    `shows` holds (showtime_id, screen_id) of the shows of interest; sales
    are counted only when their seat is active and on that screen.
    """
    active = t.seats.where("is_active").groupBy("screen_id").agg(F.collect_set("id").alias("active"))
    free = F.array_except("active", F.coalesce("sold", F.array().cast("array<bigint>")))
    return _with_sold(shows, t.booking_items).join(active, "screen_id", "left").select(
        "showtime_id", F.coalesce(F.array_size(free), F.lit(0)).cast("bigint").alias("free_seats"))


def show_demand(t: Tables, baskets: DataFrame) -> DataFrame:
    """Demand per show from cleaned booking requests against the seats still free.

    `baskets` holds request_id, user_id, showtime_id and cleaned seat_ids.
    They are read once: each request, account and seat of a show becomes a row,
    and equal rows are combined before they are counted, so counts are exact.
    """
    def named(kind: str, value: Column, seats: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.cast("bigint").alias("value"), seats.alias("seats"))

    none = F.lit(0)
    wanted = baskets.select("showtime_id", F.inline(F.concat(
        F.array(named("request", F.col("request_id"), F.coalesce(F.array_size("seat_ids"), none)), named("user", F.col("user_id"), none)),
        F.coalesce(F.transform("seat_ids", lambda seat: named("seat", seat, none)), F.array()))))
    different = wanted.groupBy("showtime_id", "kind", "value").agg(F.sum("seats").alias("seats"))

    def count(kind: str) -> Column:
        return F.count(F.when(F.col("kind") == kind, F.col("value")))

    per_show = different.groupBy("showtime_id").agg(
        count("request").alias("requests"), count("user").alias("requesters"),
        F.sum("seats").alias("seats_requested"), count("seat").alias("distinct_seats"))
    free = free_seats_per_show(t, t.showtimes.select(F.col("id").alias("showtime_id"), "screen_id"))
    return per_show.join(free, "showtime_id").select(
        "showtime_id", "requests", "requesters", "seats_requested", "distinct_seats", "free_seats",
        F.when(F.col("free_seats") > 0, F.col("distinct_seats").cast("double") / F.col("free_seats")).alias("pressure"))


def generate_seats(screens: DataFrame) -> DataFrame:
    """Seat layout of new screens from (request_id, screen_id, rows, seats_per_row).

    Rows are lettered from A, numbers start at 1, and the last two rows are
    premium (every row when the screen has one or two rows). Layouts must be
    validated first: the generator is only fed 1-26 rows and 1-30 seats.
    """
    r = F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("r")
    n = F.explode(F.sequence(F.lit(1), F.col("seats_per_row"))).alias("seat_number")
    premium = F.col("r") >= F.col("rows") - config.PREMIUM_ROWS
    return (
        screens.filter((F.col("rows") >= 1) & (F.col("seats_per_row") >= 1))
        .select("request_id", "screen_id", "rows", "seats_per_row", r)
        .select("*", n)
        .select(
            "request_id", "screen_id", "r",
            F.chr(F.lit(65) + F.col("r")).alias("row_label"),
            F.col("seat_number").cast("int").alias("seat_number"),
            F.when(premium, F.lit("premium")).otherwise(F.lit("standard")).alias("seat_type"),
            F.when(premium, F.lit(config.PREMIUM_MULTIPLIER)).otherwise(F.lit(config.STANDARD_MULTIPLIER))
            .cast("decimal(4,2)").alias("price_multiplier"),
            F.lit(True).alias("is_active"),
        )
    )

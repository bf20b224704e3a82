"""How customers behave over time: returning, sessions of requests, next films, and seats sold by the start."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee import config
from marquee.functions.money import micros_between, show_start, ts_literal
from marquee.functions.ordering import with_global_position
from marquee.sources import requests as rq
from marquee.sources.tables import Tables

SESSION_BREAK_MINUTES = 30
HOLDOUT_MODULUS = 5        # ids divisible by this are kept from learning
HOLDOUT_HOURS = 48         # held-out shows are forecast this long before they start
HORIZON_DAYS = 30          # sales earlier than this before a show are learnt together
SUGGESTIONS = 10
BUSY_ACCOUNTS = 4          # accounts with the most films, whose pairs of films are not listed


def customer_retention(t: Tables) -> DataFrame:
    """Weekly cohorts by first confirmed booking, and how many of each book again in every later week."""
    day = F.to_date("created_at")
    weeks = t.bookings.where("status = 'confirmed'").select(
        "user_id", F.date_sub(day, F.weekday(day)).alias("week")).distinct()
    firsts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    seen = weeks.join(firsts, "user_id").groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    ).agg(F.count(F.lit(1)).alias("active"))
    sizes = firsts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_week = weeks.agg(F.max("week")).scalar()
    later = F.sequence(F.lit(0), (F.datediff(last_week, F.col("cohort_week")) / 7).cast("int"))
    return sizes.withColumn("weeks_later", F.explode(later)).join(seen, ["cohort_week", "weeks_later"], "left").select(
        "cohort_week", "weeks_later", "cohort_size", F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("retention"))


CUSTOMER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_id, DATE_TRUNC('week', created_at)::DATE AS week
           FROM bookings WHERE status = 'confirmed'),
f AS (SELECT user_id, MIN(week) AS cohort_week FROM w GROUP BY user_id),
s AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM f GROUP BY cohort_week),
g AS (SELECT cohort_week, cohort_size,
             UNNEST(RANGE(0, ((SELECT MAX(week) FROM w) - cohort_week) // 7 + 1)) AS weeks_later FROM s),
a AS (SELECT cohort_week, (week - cohort_week) // 7 AS weeks_later, COUNT(*) AS active
      FROM w JOIN f USING (user_id) GROUP BY ALL)
SELECT cohort_week, weeks_later::INT AS weeks_later, cohort_size::BIGINT AS cohort_size,
       COALESCE(active, 0)::BIGINT AS active, COALESCE(active, 0)::DOUBLE / cohort_size AS retention
FROM g LEFT JOIN a USING (cohort_week, weeks_later)
"""


def account_activity_sessions(t: Tables) -> DataFrame:
    """Request sessions per account, with their size, mix and shortest gap.

    One account may send a large part of the log, so sessions are first cut within each clock hour. An hour
    leaves at most two pieces of an account, and only these are then joined over the hours.
    """
    limit = SESSION_BREAK_MINUTES * 60 * 1_000_000
    kinds = F.array(*map(F.lit, rq.KINDS))
    log = rq.classify(rq.distinct_log(t.api_requests)).where("user_id is not null").select(
        "user_id", "ts", F.to_date("ts").alias("day"), F.hour("ts").alias("hour"),
        F.col("kind") == "book", F.array_position(kinds, F.col("kind")).cast("int").alias("kind_no")
    ).toDF("user_id", "ts", "day", "hour", "is_book", "kind_no")
    in_hour = Window.partitionBy("user_id", "day", "hour").orderBy("ts")
    pieces = (
        log.withColumn("gap", micros_between(F.lag("ts").over(in_hour), "ts"))
        .withColumn("piece", F.count_if(F.col("gap") > limit).over(in_hour))
        .groupBy("user_id", "day", "hour", "piece")
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("requests"),
             F.bit_or(F.expr("shiftleft(1, kind_no)")).alias("kinds"), F.count_if("is_book").alias("book_requests"),
             F.min(F.when(F.col("gap") <= limit, F.col("gap"))).alias("inner_gap"))
    )
    in_order = Window.partitionBy("user_id").orderBy("first")
    return (
        pieces.withColumn("gap", micros_between(F.lag("last").over(in_order), "first"))
        .withColumn("session", F.count_if(F.col("gap") > limit).over(in_order))
        .groupBy("user_id", "session")
        .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
             F.sum("requests").alias("requests"), F.bit_count(F.bit_or("kinds")).cast("bigint").alias("kinds"),
             F.sum("book_requests").alias("book_requests"),
             (F.min(F.least("inner_gap", F.when(F.col("gap") <= limit, F.col("gap")))) / 1_000_000)
             .alias("shortest_gap"))
        .drop("session")
    )


def movie_recommendations(t: Tables, as_of: dt.datetime = config.SNAPSHOT_AS_OF) -> DataFrame:
    """Ten films on sale for each customer: those most customers booked, without the ones they have booked.

    A customer with k booked candidates finds their ten among the first 10 + k, so only these are joined.
    """
    shows = t.showtimes.select(F.col("id").alias("showtime_id"), "movie_id")
    learnt = t.bookings.where((F.col("status") == "confirmed") & (F.col("id") % HOLDOUT_MODULUS != 0)).join(
        shows, "showtime_id").select("user_id", "movie_id").distinct()
    coming = t.showtimes.where((F.col("status") == "scheduled") & (show_start() > ts_literal(as_of)))
    on_sale = t.movies.where("status = 'now_showing'").select(F.col("id").alias("movie_id")).join(
        coming, "movie_id", "left_semi")
    popularity = learnt.groupBy("movie_id").agg(F.count(F.lit(1)).alias("fans"))
    scored = on_sale.join(popularity, "movie_id", "left").select(
        "movie_id", F.coalesce("fans", F.lit(0)).cast("double").alias("score"))
    ranked = with_global_position(scored, [F.desc("score"), F.asc("movie_id")], "place")
    booked = learnt.join(on_sale.withColumn("candidate", F.lit(1)), "movie_id", "left")
    offers = booked.groupBy("user_id").agg(F.count("candidate").alias("k")).select(
        "user_id", F.explode(F.sequence(F.lit(1), (F.col("k") + SUGGESTIONS).cast("int"))).alias("place"))
    left = offers.join(ranked, "place").join(learnt, ["user_id", "movie_id"], "left_anti")
    position = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    return left.withColumn("position", position).where(F.col("position") <= SUGGESTIONS).select(
        "user_id", "position", "movie_id", "score")


def attendance_forecast(t: Tables, as_of: dt.datetime = config.SNAPSHOT_AS_OF) -> DataFrame:
    """Seats each coming show will have sold when it starts, also for held-out past shows to measure the error.

    For every number of days before a show, a line is fitted over past shows from the seats sold by then to the
    seats sold at the start. A forecast stays between the seats already sold and the screen's capacity.
    """
    now = ts_literal(as_of)
    screens = t.screens.select(F.col("id").alias("screen_id"), "total_seats")
    shows = t.showtimes.where("status = 'scheduled'").join(screens, "screen_id").select(
        F.col("id").alias("showtime_id"), "total_seats", show_start().alias("starts_at"))
    past = F.col("starts_at") <= now
    held_out = past & (F.col("showtime_id") % HOLDOUT_MODULUS == 0)
    shows = shows.where("starts_at is not null").withColumns({"in_holdout": held_out, "learn": past & ~held_out})
    cut_off = F.when(F.col("in_holdout"), F.col("starts_at") - F.expr(f"INTERVAL {HOLDOUT_HOURS} HOURS")).otherwise(now)
    bookings = t.bookings.select(F.col("id").alias("booking_id"), "created_at")
    sales = t.booking_items.select("booking_id", "showtime_id").join(bookings, "booking_id").join(shows, "showtime_id")

    day = 24 * 3600 * 1_000_000
    days_early = F.least(F.floor(micros_between("created_at", "starts_at") / day), F.lit(HORIZON_DAYS)).cast("int")
    sold_by = sales.where("learn").groupBy("showtime_id", days_early.alias("early")).agg(
        F.count(F.lit(1)).alias("n")).where("early >= 0").select(
        "showtime_id", "n", F.explode(F.sequence(F.lit(0), F.col("early"))).alias("days"))
    sold_by = sold_by.groupBy("showtime_id", "days").agg(F.sum("n").alias("known"))
    curve = shows.where("learn").select(
        "showtime_id", F.explode(F.sequence(F.lit(0), F.lit(HORIZON_DAYS))).alias("days")).join(
        sold_by, ["showtime_id", "days"], "left").select(
        "showtime_id", "days", F.coalesce("known", F.lit(0)).cast("double").alias("known"))
    final = curve.where("days = 0").select("showtime_id", F.col("known").alias("final"))
    lines = curve.join(final, "showtime_id").groupBy("days").agg(
        F.regr_slope("final", "known").alias("slope"), F.regr_intercept("final", "known").alias("base"),
        F.avg("final").alias("mean"))

    known = sales.where(~F.col("learn") & (F.col("created_at") <= cut_off)).groupBy("showtime_id").agg(
        F.count(F.lit(1)).alias("known_seats"))
    days_left = F.least(F.ceil(micros_between(cut_off, "starts_at") / day), F.lit(HORIZON_DAYS)).cast("int")
    targets = shows.where(~F.col("learn")).withColumn("days", days_left).join(known, "showtime_id", "left").withColumn(
        "known_seats", F.coalesce("known_seats", F.lit(0)).cast("bigint")).join(lines, "days", "left")
    # Where all past shows had sold equally many seats there is no line, only their mean.
    expected = F.coalesce(F.col("base") + F.col("slope") * F.col("known_seats"), F.col("mean"), F.lit(0.0))
    return targets.select(
        "showtime_id", "in_holdout", "known_seats",
        F.greatest(F.col("known_seats"), F.least(F.col("total_seats"), F.round(expected, 6))).cast("double")
        .alias("forecast"))


def also_booked(t: Tables) -> DataFrame:
    """For each film, the ten now showing that its customers also booked most beyond chance.

    `surplus` is the number of common customers less those expected if both films drew theirs independently.
    It is ranked as a whole number, multiplied by all customers, so that equal ones tie exactly.

    An account that books for others, such as a box office, has nearly every film and so makes nearly every pair. The
    few busiest accounts are therefore not paired film by film: each film has a bit for each of them. Among films
    with the same bits that share no other customer with a given film, those with fewer customers come first, so
    only the first of them can be among its ten.
    """
    shows = t.showtimes.select(F.col("id").alias("showtime_id"), "movie_id")
    seen = t.bookings.where("status = 'confirmed' and user_id is not null").join(shows, "showtime_id").where(
        "movie_id is not null").select("user_id", "movie_id").distinct()
    busiest = [r.user_id for r in seen.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").take(BUSY_ACCOUNTS)]
    bit = F.lit(0)
    for i, account in enumerate(busiest):
        bit = F.when(F.col("user_id") == account, 1 << i).otherwise(bit)
    films = seen.groupBy("movie_id").agg(F.count("*").cast("decimal(19,0)").alias("fans"), F.sum(bit).alias("busy"))
    everyone = seen.agg(F.count_distinct("user_id").cast("decimal(19,0)").alias("everyone"))
    showing = t.movies.where("status = 'now_showing'").select(F.col("id").alias("movie_id"))
    also_films = films.join(showing, "movie_id", "left_semi").toDF("also_movie_id", "also_fans", "also_busy")

    others = seen.where(~F.col("user_id").isin(busiest))
    pairs = others.join(others.join(showing, "movie_id", "left_semi").withColumnRenamed(
        "movie_id", "also_movie_id"), "user_id")
    alike = Window.partitionBy("also_busy").orderBy("also_fans", "also_movie_id")
    first = also_films.where("also_busy > 0").withColumn("place", F.row_number().over(alike)).where(
        F.col("place") <= SUGGESTIONS + 1)  # one of them may be the film itself
    by_bits = films.join(F.broadcast(first), F.col("busy").bitwiseAND(F.col("also_busy")) > 0).select(
        "movie_id", "also_movie_id", F.lit(0).alias("n"))
    common = pairs.select("movie_id", "also_movie_id", F.lit(1).alias("n")).unionAll(by_bits).where(
        "movie_id <> also_movie_id").groupBy("movie_id", "also_movie_id").agg(F.sum("n").alias("n"))
    scored = common.join(films, "movie_id").join(also_films, "also_movie_id").join(F.broadcast(everyone)).withColumn(
        "common", F.col("n") + F.bit_count(F.col("busy").bitwiseAND(F.col("also_busy")))).withColumn(
        "excess", F.col("common").cast("decimal(19,0)") * F.col("everyone") - F.col("fans") * F.col("also_fans"))
    ranked = Window.partitionBy("movie_id").orderBy(F.desc("excess"), "also_movie_id")
    return scored.where("excess > 0").withColumn("position", F.row_number().over(ranked)).where(
        F.col("position") <= SUGGESTIONS).select("movie_id", "position", "also_movie_id", "common", (
            F.col("excess").cast("double") / F.col("everyone").cast("double")).alias("surplus"))


ALSO_BOOKED_SQL = """
WITH seen AS (
  SELECT DISTINCT b.user_id, s.movie_id FROM bookings b JOIN showtimes s ON s.id = b.showtime_id
  WHERE b.status = 'confirmed' AND b.user_id IS NOT NULL AND s.movie_id IS NOT NULL),
fans AS (SELECT movie_id, COUNT(*) AS n FROM seen GROUP BY movie_id),
common AS (
  SELECT a.movie_id, b.movie_id AS also_movie_id, COUNT(*) AS common
  FROM seen a JOIN seen b ON b.user_id = a.user_id AND b.movie_id <> a.movie_id GROUP BY ALL),
scored AS (
  SELECT c.*, everyone, common * everyone - a.n * b.n AS excess
  FROM common c JOIN fans a ON a.movie_id = c.movie_id JOIN fans b ON b.movie_id = c.also_movie_id
  CROSS JOIN (SELECT COUNT(DISTINCT user_id) AS everyone FROM seen)
  WHERE c.also_movie_id IN (SELECT id FROM movies WHERE status = 'now_showing'))
SELECT movie_id, ROW_NUMBER() OVER (PARTITION BY movie_id ORDER BY excess DESC, also_movie_id) AS position,
       also_movie_id, common, excess / everyone AS surplus
FROM scored WHERE excess > 0 QUALIFY position <= 10
"""

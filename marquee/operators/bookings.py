"""Seat admission, posting of admitted bookings, and cancellations.

Admission must equal deciding booking requests one at a time per show in
(ts, request_id) order: a request is accepted when none of its seats is sold
or held by a request accepted earlier; a rejected request holds nothing.
For {1,2}, {2,3}, {3,4} that accepts the first and third, so "earliest
requester per seat wins" is wrong.

The one-at-a-time rule is evaluated in parallel rounds, with no per-show
collection and no sequential loop over requests:

* A request naming a seat that is already sold, and not given back before the
  request comes, can never be admitted: it is rejected first, by a join.
* In each round, every undecided request that is the earliest undecided
  request for *every* one of its seats is accepted. Nothing earlier can
  still take those seats: earlier requests are either rejected (they hold
  nothing) or accepted (and then this one would already have been rejected).
* Every undecided request sharing a seat with a newly accepted one is then
  rejected, unless that one gives its seats back first. When a booking would be
  cancelled is known before it is decided, since no cancellation depends on seats.

Each round accepts at least the earliest undecided request of every show, so
the rounds end; in practice almost all requests are settled in the first two. The per-seat "earliest" is a hash
aggregate with a map-side partial step, so a hot show or seat is pre-combined
before the shuffle. A round's undecided set is written to the shared folder,
which bounds the lineage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee import config
from marquee.functions.money import charged_total, seat_price, show_start
from marquee.operators.changes import ChangeResult, id_base, order_key
from marquee.operators.validation import clean_booking_requests, eligibility, first_reason
from marquee.sources import requests as rq
from marquee.sources.tables import Tables, table_schema


def admit_seats(requests: DataFrame, sold: DataFrame, work_dir: str, order: Column | None = None) -> DataFrame:
    """Decide seat admission for eligible requests.

    requests: request_id, ts, showtime_id, seat_ids (distinct, non-empty).
    sold: showtime_id, seat_id pairs already sold.
    Both may have free_at: the order key of the cancellation that gives the
    seats back, null if none does. `order` is (ts, request_id) if not given.
    Returns request_id, showtime_id, accepted.
    """
    def free_at(df: DataFrame) -> Column:
        return (F.col("free_at") if "free_at" in df.columns else F.lit(None).cast(key)).alias("free_at")

    seat = ["showtime_id", "seat_id"]
    keyed = requests.withColumn("ord", order_key() if order is None else order)
    key = keyed.schema["ord"].dataType
    pairs = keyed.select("request_id", "showtime_id", "ord", free_at(requests), F.explode("seat_ids").alias("seat_id"))
    base = requests.select("request_id", "showtime_id")

    def overlapping(later: DataFrame, holders: DataFrame) -> DataFrame:
        """request_id of the requests for a seat that someone holds when they come."""
        held = holders.select(*[F.col(c).alias(f"held_{c}") for c in seat], F.col("free_at").alias("until"))
        same = F.expr("showtime_id = held_showtime_id and seat_id = held_seat_id and (until is null or ord < until)")
        return later.join(held, same, "left_semi").select("request_id").distinct()

    blocked = overlapping(pairs, sold.select(*seat, free_at(sold)))
    step = _save(blocked.withColumn("accepted", F.lit(False)), work_dir, "steps/round=0")
    live = _save(pairs.join(step, "request_id", "left_anti"), work_dir, "open-0")

    round_no = 0
    while not live.isEmpty():
        round_no += 1
        head = live.groupBy(*seat).agg(F.min("ord").alias("head"))
        ready = (
            live.join(head, seat)
            .groupBy("request_id")
            .agg(F.min((F.col("ord") == F.col("head")).cast("int")).alias("all_head"))
            .filter(F.col("all_head") == 1)
            .select("request_id")
        )
        won = live.join(ready, "request_id", "left_semi")
        lost = overlapping(live.join(ready, "request_id", "left_anti"), won)
        step = ready.withColumn("accepted", F.lit(True)).unionByName(lost.withColumn("accepted", F.lit(False)))
        step = _save(step, work_dir, f"steps/round={round_no}")
        live = _save(live.join(step, "request_id", "left_anti"), work_dir, f"open-{round_no}")

    decided = requests.sparkSession.read.schema(step.schema).parquet(os.path.join(work_dir, "steps"))
    return base.join(decided.select("request_id", "accepted"), "request_id")


def admission(t: Tables, work_dir: str) -> DataFrame:
    """Eligibility then seat admission for every booking request.

    Returns request_id, ts, user_id, showtime_id, seat_ids, method, reason,
    accepted.
    """
    # Saved, since several joins need them and reading their bodies is what costs most.
    cleaned = _save(clean_booking_requests(rq.book_requests(t.api_requests)), work_dir, "cleaned")
    e = _save(eligibility(t, cleaned).select(
        "request_id", "ts", "user_id", "showtime_id", "seat_ids", "method", "reason"), work_dir, "eligibility")
    eligible = e.filter(F.col("reason").isNull())
    decided = admit_seats(eligible, t.booking_items, work_dir).select("request_id", "accepted")
    out = e.join(decided, "request_id", "left").select(
        "request_id", "ts", "user_id", "showtime_id", "seat_ids", "method",
        F.coalesce(F.col("reason"), F.when(~F.col("accepted"), F.lit("seat_taken"))).alias("reason"),
    )
    return _save(out.withColumn("accepted", F.col("reason").isNull()), work_dir, "decided")


def _save(df: DataFrame, work_dir: str, name: str) -> DataFrame:
    """Write an intermediate result once to the job's folder and continue from the files."""
    path = os.path.join(work_dir, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def booking_reference(booking_id: Column, created_at: Column) -> Column:
    """`CV-yymmdd-XXXXXX`: six upper-case hex digits from a hash of the booking id."""
    digest = F.upper(F.substring(F.sha2(F.concat(F.lit("booking:"), booking_id.cast("string")), 256), 1, 6))
    return F.concat(F.lit("CV-"), F.date_format(created_at, "yyMMdd"), F.lit("-"), digest)


def payment_reference(booking_id: Column) -> Column:
    """`PAY-` plus ten upper-case hex digits from a hash of the booking id."""
    digest = F.upper(F.substring(F.sha2(F.concat(F.lit("payment:"), booking_id.cast("string")), 256), 1, 10))
    return F.concat(F.lit("PAY-"), digest)


def post_bookings(t: Tables, admitted: DataFrame) -> DataFrame:
    """One row per new booking item of the admitted requests.

    admitted: request_id, ts, user_id, showtime_id, seat_ids, method.
    Booking ids are the bookings table's largest id plus the request id;
    item ids the items table's largest id plus request_id × 10 + position.
    """
    booking_base = id_base(t.bookings)
    item_base = id_base(t.booking_items)
    shows = t.showtimes.select(F.col("id").alias("showtime_id"), "base_price")
    seats = t.seats.select(F.col("id").alias("seat_id"), "price_multiplier")
    items = (
        admitted.select("request_id", "ts", "user_id", "showtime_id", "method",
                        F.posexplode("seat_ids").alias("pos", "seat_id"))
        .join(shows, "showtime_id").join(seats, "seat_id")
        .withColumn("booking_id", F.lit(booking_base).cast("bigint") + F.col("request_id"))
        .withColumn("item_id", F.lit(item_base).cast("bigint") + F.col("request_id") * 10 + F.col("pos"))
        .withColumn("product", F.col("base_price") * F.col("price_multiplier"))
    )
    totals = items.groupBy("request_id").agg(charged_total(F.sum("product")).alias("total_amount"))
    method = F.when(F.col("method").isin(*config.PAYMENT_METHODS), F.col("method")).otherwise(F.lit("visa"))
    return items.join(totals, "request_id").select(
        "request_id", "booking_id", "user_id", "showtime_id", "seat_id",
        seat_price("base_price", "price_multiplier").alias("unit_price"),
        "total_amount", F.lit("confirmed").alias("status"), F.col("ts").alias("created_at"),
        method.alias("payment_method"), F.lit("paid").alias("payment_status"),
        booking_reference(F.col("booking_id"), F.col("ts")).alias("reference"),
        payment_reference(F.col("booking_id")).alias("transaction_reference"),
        "item_id",
    )


def _table(df: DataFrame, name: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table_schema(name).fields])


def posted_tables(t: Tables, posted: DataFrame) -> dict[str, DataFrame]:
    """New bookings, booking_items and payments versions with the posted rows added."""
    per_booking = posted.groupBy("booking_id").agg(
        F.first("user_id").alias("user_id"), F.first("showtime_id").alias("showtime_id"),
        F.first("reference").alias("reference"), F.first("total_amount").alias("total_amount"),
        F.first("created_at").alias("created_at"), F.first("payment_method").alias("method"),
        F.first("transaction_reference").alias("transaction_reference"),
    )
    bookings = per_booking.select(
        F.col("booking_id").alias("id"), "user_id", "showtime_id", "reference", "total_amount",
        F.lit("confirmed").alias("status"), "created_at", F.lit(None).cast("timestamp_ntz").alias("cancelled_at"))
    items = posted.select(F.col("item_id").alias("id"), "booking_id", "showtime_id", "seat_id", "unit_price")
    payments = per_booking.select(
        "booking_id", F.col("total_amount").alias("amount"), "method", F.lit("paid").alias("status"),
        "transaction_reference", F.col("created_at").alias("paid_at"))
    return {
        "bookings": t.bookings.unionByName(_table(bookings, "bookings")),
        "booking_items": t.booking_items.unionByName(_table(items, "booking_items")),
        "payments": t.payments.unionByName(_table(payments, "payments")),
    }


def process_booking_requests(t: Tables, work_dir: str) -> ChangeResult:
    """Decide every booking request and post the admitted ones."""
    decided = admission(t, work_dir)
    posted = _save(post_bookings(t, decided.filter("accepted")), work_dir, "posted")
    totals = posted.select("request_id", "booking_id", "total_amount").dropDuplicates(["request_id"])
    outcomes = decided.join(totals, "request_id", "left").select(
        "request_id", "accepted", "reason", "booking_id", "total_amount")
    return ChangeResult(outcomes, {**posted_tables(t, posted), "posted": posted})


# ---------------------------------------------------------------- cancellations

def cancel_bookings(t: Tables, save: Callable[[DataFrame], DataFrame] = lambda decided: decided) -> ChangeResult:
    """Apply cancellation requests in order.

    Reasons: not_customer; not_cancellable (no confirmed booking with that
    id owned by the caller, counting cancellations accepted earlier);
    too_late (the show starts no more than two hours after the request).
    Per booking, the earliest request that passes every rule is accepted;
    later requests for it are not_cancellable, earlier failing ones keep
    their own reason. This is a per-booking aggregate and a join. All table
    versions follow from the decisions; `save` can store these, so that they
    are worked out once.
    """
    req = rq.cancel_requests(t.api_requests)
    customers = t.users.filter(F.col("role_id") == config.ROLE_CUSTOMER).select(
        F.col("id").alias("user_id"), F.lit(True).alias("is_customer"))
    shows = t.showtimes.select(F.col("id").alias("showtime_id"), "show_date", "start_time")
    stored = t.bookings.filter(F.col("status") == "confirmed").select(
        F.col("id").alias("booking_id"), F.col("user_id").alias("owner"), "showtime_id"
    ).join(shows, "showtime_id", "left").withColumn("starts_at", show_start())
    r = req.join(customers, "user_id", "left").join(stored, "booking_id", "left")
    owned = F.col("owner").isNotNull() & (F.col("owner") == F.col("user_id"))
    in_time = F.coalesce(F.col("starts_at") > F.col("ts") + F.expr(f"INTERVAL {config.CANCEL_CUTOFF_HOURS} HOURS"),
                         F.lit(False))
    passing = r.filter(F.col("is_customer").isNotNull() & owned & in_time)
    first = passing.groupBy("booking_id").agg(F.min(order_key()).alias("first_ord"))
    r = r.join(first, "booking_id", "left")
    reason = first_reason(
        (F.col("is_customer").isNull(), "not_customer"),
        (~owned, "not_cancellable"),
        (F.col("first_ord").isNotNull() & (order_key() > F.col("first_ord")), "not_cancellable"),
        (~in_time, "too_late"),
    )
    r = r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    decided = save(r.select("request_id", "booking_id", "accepted", "reason", "ts"))
    done = decided.filter("accepted").select("booking_id", F.col("ts").alias("cancel_ts"))
    return ChangeResult(decided.drop("ts"), cancelled_tables(
        {"bookings": t.bookings, "booking_items": t.booking_items, "payments": t.payments}, done))


def cancelled_tables(tables: dict[str, DataFrame], done: DataFrame) -> dict[str, DataFrame]:
    """bookings, booking_items and payments after the cancellations in `done` (booking_id, cancel_ts)."""
    cancelled = F.col("cancel_ts").isNotNull()
    bookings = tables["bookings"].join(done.withColumnRenamed("booking_id", "id"), "id", "left").withColumn(
        "status", F.when(cancelled, F.lit("cancelled")).otherwise(F.col("status"))).withColumn(
        "cancelled_at", F.coalesce("cancel_ts", "cancelled_at"))
    payments = tables["payments"].join(done, "booking_id", "left").withColumn(
        "status", F.when(cancelled, F.lit("refunded")).otherwise(F.col("status")))
    return {"bookings": _table(bookings, "bookings"), "payments": _table(payments, "payments"),
            "booking_items": tables["booking_items"].join(done, "booking_id", "left_anti")}

"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

Read jobs return a lazy DataFrame. Change jobs write the new table versions
they produce into a fresh folder under the session's shared folder (see
`marquee.session.new_run_dir`), never over their input, and return their
outcome rows read back from that folder.

Jobs with `parameters` pass them to the operator of the same name: a search
text `q`, a `status`, the `day` or moment `as_of` to report on.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import (
    accounts, audience, audit, bookings, catalog, changes, customers, exports, history, moderation_model, pricing, programme,
    refunds, reports, reviews, schedule, seating, sketches, validation,
)
from marquee.session import new_run_dir
from marquee.sources import requests as rq
from marquee.sources import tables as tb
from marquee.sources.sinks import write_json_lines, write_version


def _t(spark: SparkSession, tables_dir: str) -> tb.Tables:
    return tb.Tables.load(spark, tables_dir)


def _decide_once(spark: SparkSession, job: str, change: Callable[..., changes.ChangeResult], t: tb.Tables) -> DataFrame:
    """Like `_persist` for a change that can save its decisions before the table versions are made from them."""
    run = new_run_dir(spark, job)
    result = change(t, save=lambda decided: write_version(decided, run, "outcomes"))
    for name, df in result.tables.items():
        write_version(df, run, name)
    return result.outcomes


def _persist(spark: SparkSession, job: str, result: changes.ChangeResult) -> DataFrame:
    """Write a change's table versions and outcomes to a new folder; return the outcomes."""
    run = new_run_dir(spark, job)
    for name, df in result.tables.items():
        write_version(df, run, name)
    return write_version(result.outcomes, run, "outcomes")


# ---------------------------------------------------------------- sources

def load_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every table read with its declared schema; fails on a missing or mistyped column."""
    return tb.load_tables(spark, tables_dir)


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request id with kind, route id and body health; writes one typed table per kind beside it."""
    run = new_run_dir(spark, "read_requests")
    # Kept in the executors, not in the shared folder: sign-up bodies hold passwords.
    log = rq.classify(rq.distinct_log(_t(spark, tables_dir).api_requests)).persist()
    for kind, typed in rq.TYPED_REQUESTS.items():
        write_version(typed(log), run, kind)
    requests = write_version(log.select("request_id", "ts", "user_id", "kind", "target_id", "body_ok"), run, "requests")
    log.unpersist()
    return requests


# ---------------------------------------------------------------- reports

def showtime_occupancy(spark, tables_dir, **parameters):
    """How full each of today's scheduled shows is: sold seats, capacity and whole-number percentage."""
    return reports.showtime_occupancy(_t(spark, tables_dir), **parameters)


def occupancy_history(spark, tables_dir):
    """Occupancy of every scheduled show on every date, for trend reports."""
    return reports.occupancy_history(_t(spark, tables_dir))


def dashboard_summary(spark, tables_dir, **parameters):
    """One dashboard row: movies, customers, confirmed bookings, pending reviews, today's revenue."""
    return reports.dashboard_summary(_t(spark, tables_dir), **parameters)


def customer_spend(spark, tables_dir):
    """Every customer with contact details, bookings of any status and confirmed spend; newest first."""
    return reports.customer_spend(_t(spark, tables_dir))


def daily_revenue(spark, tables_dir):
    """Per booking date: confirmed bookings and takings, cancellations and refunds."""
    return reports.daily_revenue(_t(spark, tables_dir))


def movie_sales_summary(spark, tables_dir):
    """Per movie: scheduled shows, tickets sold, bookings by status and gross takings."""
    return reports.movie_sales_summary(_t(spark, tables_dir))


def slot_occupancy_profile(spark, tables_dir, **parameters):
    """Typical fill by weekday, time slot and screen type over shows already started."""
    return reports.slot_occupancy_profile(_t(spark, tables_dir), **parameters)


# ---------------------------------------------------------------- catalogue and schedule

def movie_genre_list(spark, tables_dir):
    """Each movie's distinct genres, sorted and joined, or null."""
    return catalog.movie_genre_list(_t(spark, tables_dir))


def movie_search(spark, tables_dir, **parameters):
    """Title pattern and status search with genre labels, newest release first."""
    return catalog.movie_search(_t(spark, tables_dir), **parameters)


def movie_multi_field_search(spark, tables_dir, **parameters):
    """Admin filter: movies whose title, language, status or rating contains the text."""
    return catalog.movie_multi_field_search(_t(spark, tables_dir), **parameters)


def catalog_feed(spark, tables_dir):
    """Publishable catalogue: resolved image paths and display labels for every movie."""
    return catalog.catalog_feed(_t(spark, tables_dir))


def featured_movie(spark, tables_dir, **parameters):
    """The home-page spotlight: the pinned now-showing movie, else the newest one."""
    return catalog.featured_movie(_t(spark, tables_dir), **parameters)


def next_showtime(spark, tables_dir, **parameters):
    """Each movie's first upcoming show with its card label."""
    return catalog.next_showtime(_t(spark, tables_dir), **parameters)


def movie_details(spark, tables_dir, **parameters):
    """One nested document per movie with genres, upcoming shows and approved reviews."""
    return catalog.movie_details(_t(spark, tables_dir), **parameters)


def movie_rating_summary(spark, tables_dir):
    """Mean approved rating per movie with a one-decimal display value."""
    return catalog.movie_rating_summary(_t(spark, tables_dir))


def upcoming_showtimes(spark, tables_dir, **parameters):
    """Scheduled shows from now on, with screen name and type, per movie in order."""
    return schedule.upcoming_showtimes_sorted(_t(spark, tables_dir), **parameters)


def show_calendar(spark, tables_dir, **parameters):
    """Date tabs per movie: sessions per upcoming date with month, day and caption."""
    return schedule.show_calendar(_t(spark, tables_dir), **parameters)


def active_screens(spark, tables_dir):
    """Active screens with type and capacity, by id."""
    return schedule.active_screens(_t(spark, tables_dir))


def approved_reviews(spark, tables_dir):
    """Approved reviews with the reviewer's name, per movie newest first."""
    return reviews.approved_reviews_sorted(_t(spark, tables_dir))


def moderation_queue(spark, tables_dir):
    """Every review in moderation order with its queue position."""
    return reviews.moderation_queue(_t(spark, tables_dir))


# ---------------------------------------------------------------- seats and prices

def seat_map(spark, tables_dir):
    """Every active seat of every show with its price and whether it is sold."""
    return seating.seat_map_sorted(_t(spark, tables_dir))


def seat_rows(spark, tables_dir):
    """Seat maps grouped by row, seats in number order, with free seats per row."""
    return seating.seat_rows(_t(spark, tables_dir)).orderBy("showtime_id", "row_label")


def seat_sales_heatmap(spark, tables_dir):
    """How often each seat has sold across its screen's shows."""
    return seating.seat_sales_heatmap(_t(spark, tables_dir))


def _baskets(t: tb.Tables) -> DataFrame:
    return validation.clean_booking_requests(rq.book_requests(t.api_requests))


def show_demand(spark, tables_dir):
    """Booking demand per show against the seats still free."""
    t = _t(spark, tables_dir)
    return seating.show_demand(t, _baskets(t))


def booking_totals(spark, tables_dir):
    """Recomputed charge of every confirmed booking beside its stored total."""
    return pricing.booking_totals(_t(spark, tables_dir))


def checkout_quote(spark, tables_dir):
    """Checkout quote for every booking request's basket."""
    t = _t(spark, tables_dir)
    return pricing.checkout_quote(t, _baskets(t))


# ---------------------------------------------------------------- customers

def user_lookup(spark, tables_dir):
    """Existing accounts matching the emails of sign-up requests, without credentials."""
    t = _t(spark, tables_dir)
    return customers.user_lookup(t, rq.register_requests(t.api_requests))


def booking_history(spark, tables_dir):
    """Every booking with movie, show, screen, payment and seat labels, per customer newest first."""
    return customers.booking_history_sorted(_t(spark, tables_dir))


def booking_ticket(spark, tables_dir):
    """Ticket lookup for the (booking, user) pairs named by cancellation requests."""
    t = _t(spark, tables_dir)
    return customers.booking_ticket(t, rq.cancel_requests(t.api_requests))


# ---------------------------------------------------------------- validation

def validate_movies(spark, tables_dir):
    """Movie create and edit requests cleaned, with defaults and their first failing reason."""
    return validation.validate_movies(_t(spark, tables_dir).api_requests)


def validate_booking_requests(spark, tables_dir):
    """Booking requests' show id, seats and payment cleaned, with the form-level reason."""
    return validation.validate_booking_requests(_t(spark, tables_dir).api_requests)


def booking_eligibility(spark, tables_dir):
    """Full pre-seat check of booking requests: role, form, show and seats."""
    t = _t(spark, tables_dir)
    return validation.booking_eligibility(t, t.api_requests)


def seat_conflicts(spark, tables_dir):
    """Booking requests naming seats already sold, with those seats."""
    t = _t(spark, tables_dir)
    return validation.seat_conflicts(t, _baskets(t))


def schedule_conflicts(spark, tables_dir):
    """Proposed shows whose screen, date and start are already taken, with the occupying title."""
    t = _t(spark, tables_dir)
    return validation.schedule_conflicts(t, t.api_requests)


def validation_report(spark, tables_dir):
    """Counts of stateless validation outcomes per request kind and reason."""
    t = _t(spark, tables_dir)
    return validation.validation_report(t, t.api_requests)


# ---------------------------------------------------------------- audits and sketches

def reconcile_ledger(spark, tables_dir):
    """Bookings whose payment, status, items or total break the booking rules."""
    return audit.reconcile_ledger(_t(spark, tables_dir))


def integrity_check(spark, tables_dir):
    """Violation counts for every integrity rule across the stored tables."""
    return audit.integrity_check(_t(spark, tables_dir))


def approx_distinct_bookers(spark, tables_dir):
    """Estimated distinct customers with a confirmed booking, per movie and overall."""
    return sketches.approx_distinct_bookers(_t(spark, tables_dir))


def booking_lead_time_quantiles(spark, tables_dir):
    """Approximate median, 90th and 99th percentile booking lead time per screen type."""
    return sketches.booking_lead_time_quantiles(_t(spark, tables_dir))


def top_requesting_accounts(spark, tables_dir):
    """Accounts sending the largest shares of requests."""
    return sketches.top_requesting_accounts(_t(spark, tables_dir))


def review_moderation_model(spark, tables_dir):
    """Reject scores for pending and held-out reviews from a model trained on moderated ones."""
    return moderation_model.review_moderation_model(_t(spark, tables_dir))


def refund_liability(spark, tables_dir, **parameters):
    """Money refunded and still refundable per show date, to size the cash held for cancellations."""
    return refunds.refund_liability(_t(spark, tables_dir), **parameters)


def cancellation_patterns(spark, tables_dir):
    """Cancellations per movie, screen type and hours before the show, to spot shows that empty out."""
    return refunds.cancellation_patterns(_t(spark, tables_dir))


def group_seating(spark, tables_dir, **parameters):
    """Where a group can still sit together in every bookable show."""
    return seating.group_seating(_t(spark, tables_dir), **parameters)


def customer_retention(spark, tables_dir):
    """Weekly cohorts by first booking and the share that books again in every later week."""
    return audience.customer_retention(_t(spark, tables_dir))


def account_activity_sessions(spark, tables_dir):
    """Request sessions per account with size, mix and pace, to tell counters and bots from people."""
    return audience.account_activity_sessions(_t(spark, tables_dir))


def movie_recommendations(spark, tables_dir, **parameters):
    """Ten films now on sale that each customer is most likely to book next."""
    return audience.movie_recommendations(_t(spark, tables_dir), **parameters)


def attendance_forecast(spark, tables_dir, **parameters):
    """Seats each coming show will have sold when it starts, to plan staff and spot empty shows."""
    return audience.attendance_forecast(_t(spark, tables_dir), **parameters)


# ---------------------------------------------------------------- changes

def call_off_shows(spark, tables_dir):
    """Call off coming shows of closed screens, refund their bookings, and list the customers to tell."""
    run = new_run_dir(spark, "call_off_shows")
    t = _t(spark, tables_dir)
    told = write_version(refunds.customers_to_tell(t), run, "outcomes")
    for name, df in refunds.call_off_shows(t, told).tables.items():
        write_version(df, run, name)
    return told


def movie_history(spark, tables_dir):
    """Every version of each stored movie: when it held, who made it and which fields changed."""
    full = write_version(history.movie_history(_t(spark, tables_dir)), new_run_dir(spark, "movie_history"), "history")
    return full.select("movie_id", "version", "request_id", "changed_by", "valid_from", "valid_to", "title",
                       "status", "changed")


def import_movies(spark, tables_dir):
    """Validate movie-create requests and append the valid movies; writes a new movies version."""
    return _persist(spark, "import_movies", changes.import_movies(_t(spark, tables_dir)))


def update_movies(spark, tables_dir):
    """Apply movie edits in order, clearing the pin when the featured movie leaves now_showing."""
    return _persist(spark, "update_movies", changes.update_movies(_t(spark, tables_dir)))


def delete_movies(spark, tables_dir):
    """Delete movies without bookings, cascading to shows, reviews, genre links and the pin."""
    return _decide_once(spark, "delete_movies", changes.delete_movies, _t(spark, tables_dir))


def set_featured_movie(spark, tables_dir):
    """Pin now-showing movies on request; the last accepted pin wins."""
    return _persist(spark, "set_featured_movie", changes.set_featured_movie(_t(spark, tables_dir)))


def import_screens(spark, tables_dir):
    """Add valid new screens with their generated seat layouts."""
    return _persist(spark, "import_screens", changes.import_screens(_t(spark, tables_dir)))


def generate_seats(spark, tables_dir):
    """Seats generated for the screens import_screens accepts."""
    run = new_run_dir(spark, "generate_seats")
    res = changes.import_screens(_t(spark, tables_dir))
    return write_version(res.tables["generated_seats"], run, "generated_seats")


def schedule_showtimes(spark, tables_dir):
    """Add valid proposed shows as scheduled, refusing slot clashes."""
    return _persist(spark, "schedule_showtimes", changes.schedule_showtimes(_t(spark, tables_dir)))


def import_customers(spark, tables_dir):
    """Register customers from sign-up requests, refusing duplicate emails."""
    return _persist(spark, "import_customers", changes.import_customers(_t(spark, tables_dir)))


def update_profiles(spark, tables_dir):
    """Apply customers' profile edits; the last accepted edit wins."""
    return _persist(spark, "update_profiles", changes.update_profiles(_t(spark, tables_dir)))


def upsert_reviews(spark, tables_dir):
    """Insert or replace reviews, one per customer and movie, back to pending."""
    return _persist(spark, "upsert_reviews", changes.upsert_reviews(_t(spark, tables_dir)))


def moderate_reviews(spark, tables_dir):
    """Apply moderators' status changes; the last accepted one wins."""
    return _persist(spark, "moderate_reviews", changes.moderate_reviews(_t(spark, tables_dir)))


def cancel_bookings(spark, tables_dir):
    """Apply cancellations in order: release seats, refund payments, mark bookings cancelled."""
    return _decide_once(spark, "cancel_bookings", bookings.cancel_bookings, _t(spark, tables_dir))


def admit_bookings(spark, tables_dir):
    """Seat admission alone for the requests that pass every other check."""
    run = new_run_dir(spark, "admit_bookings")
    t = _t(spark, tables_dir)
    decided = bookings.admission(t, os.path.join(run, "rounds"))
    out = decided.filter(F.col("reason").isNull() | (F.col("reason") == "seat_taken")).select(
        "request_id", "showtime_id", "accepted", "reason")
    return write_version(out, run, "outcomes")


def process_booking_requests(spark, tables_dir):
    """Decide every booking request in order and post the admitted ones as new table versions."""
    run = new_run_dir(spark, "process_booking_requests")
    res = bookings.process_booking_requests(_t(spark, tables_dir), os.path.join(run, "rounds"))
    posted = res.tables.pop("posted")
    for name, df in res.tables.items():
        write_version(df, run, name)
    write_version(posted, run, "posted_items")
    return write_version(res.outcomes, run, "outcomes")


def post_bookings(spark, tables_dir):
    """Booking, seat item and payment rows for every admitted booking request."""
    run = new_run_dir(spark, "post_bookings")
    t = _t(spark, tables_dir)
    decided = bookings.admission(t, os.path.join(run, "rounds"))
    posted = bookings.post_bookings(t, decided.filter("accepted"))
    posted = write_version(posted, run, "posted_items")
    for name, df in bookings.posted_tables(t, posted).items():
        write_version(df, run, name)
    return posted.drop("item_id")


# ---------------------------------------------------------------- replay

def replay_request_log(spark, tables_dir):
    """Replay the whole request log across all kinds; one outcome per request, new tables written."""
    from marquee.plans.replay import replay_request_log as run

    return run(spark, tables_dir)


def request_outcome_summary(spark, tables_dir):
    """Accepted and rejected counts per request kind and reason after replaying the log."""
    from marquee.plans.replay import request_outcome_summary as run

    return run(spark, tables_dir)


# ---------------------------------------------------------------- exports

def write_tables(spark, tables_dir):
    """Write bookings, items and payments partitioned by date; report rows per partition."""
    t = _t(spark, tables_dir)
    run = new_run_dir(spark, "write_tables")
    shows = t.showtimes.select(F.col("id").alias("showtime_id"), F.col("show_date").alias("part_date")) \
        .dropDuplicates(["showtime_id"])
    parts = {
        "bookings": t.bookings.withColumn("part_date", F.to_date("created_at")),
        "payments": t.payments.withColumn("part_date", F.to_date("paid_at")),
        "booking_items": t.booking_items.join(shows, "showtime_id", "left").select(
            *t.booking_items.columns, "part_date"),
    }
    report = None
    for name, df in parts.items():
        by_date = df.hint("rebalance", F.col("part_date"))  # few files per date; a very busy date gets several
        written = write_version(by_date, run, name, partition_by=["part_date"])
        counts = written.groupBy("part_date").agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("part_date").cast("date").alias("part_date"), "row_count")
        report = counts if report is None else report.unionByName(counts)
    return report


def export_json(spark, tables_dir):
    """Booking history as JSON Lines, one object per booking."""
    run = new_run_dir(spark, "export_json")
    lines = exports.booking_history_lines(_t(spark, tables_dir))
    lines = write_version(lines, run, "lines")
    write_json_lines(lines, run, "booking_history.jsonl")
    return lines


def customer_history_export(spark, tables_dir):
    """One JSON document per customer with their whole booking history, as JSON Lines."""
    run = new_run_dir(spark, "customer_history_export")
    docs = write_version(exports.customer_history_documents(_t(spark, tables_dir)), run, "documents")
    write_json_lines(docs, run, "customers.jsonl", column="document")
    return docs


def movie_details_export(spark, tables_dir):
    """Movie detail documents as JSON Lines for the catalogue site."""
    run = new_run_dir(spark, "movie_details_export")
    docs = write_version(exports.movie_details_documents(_t(spark, tables_dir)), run, "documents")
    write_json_lines(docs, run, "movies.jsonl", column="document")
    return docs


def screen_turnaround(spark, tables_dir):
    """Time left to clear each screen between shows, and shows that begin before the film on screen ends."""
    return schedule.screen_turnaround(_t(spark, tables_dir))


def repeat_sign_ups(spark, tables_dir):
    """Accepted sign-ups by people who may have an account already."""
    return accounts.repeat_sign_ups(_t(spark, tables_dir))


def erase_closed_accounts(spark, tables_dir):
    """Tables without the personal data of closed accounts; returns what was cleared for each."""
    return _persist(spark, "erase_closed_accounts", accounts.erase_closed_accounts(_t(spark, tables_dir)))


def also_booked(spark, tables_dir):
    """For each film, the films now showing that its customers also booked more often than chance."""
    return audience.also_booked(_t(spark, tables_dir))


def plan_programme(spark, tables_dir, **parameters):
    """A film for every free slot of the coming weeks, so that the most seats are likely to sell."""
    return programme.plan_programme(_t(spark, tables_dir), **parameters)

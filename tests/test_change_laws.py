"""Laws of the bulk change jobs on the stored tables: one outcome per request, keys stay unique."""

from pyspark.sql import functions as F

from marquee.operators import bookings as bk
from marquee.operators import changes
from marquee.sources import requests as rq


def _one_outcome_each(res, kind, t):
    ids = rq.read_requests(t.api_requests).filter(F.col("kind") == kind).select("request_id")
    got = res.outcomes.select("request_id")
    assert got.count() == got.distinct().count() == ids.count()


def test_every_change_has_one_outcome_per_request(tables001):
    t = tables001
    for kind, job in [("movie_create", changes.import_movies), ("movie_update", changes.update_movies),
                      ("movie_delete", changes.delete_movies), ("feature", changes.set_featured_movie),
                      ("screen_create", changes.import_screens), ("showtime_create", changes.schedule_showtimes),
                      ("register", changes.import_customers), ("profile", changes.update_profiles),
                      ("review", changes.upsert_reviews), ("moderate", changes.moderate_reviews),
                      ("cancel", bk.cancel_bookings)]:
        _one_outcome_each(job(t), kind, t)


def test_keys_stay_unique_after_changes(tables001):
    t = tables001
    users = changes.import_customers(t).tables["users"]
    assert users.select(F.lower("email")).distinct().count() == users.count()
    assert users.select("id").distinct().count() == users.count()
    fb = changes.upsert_reviews(t).tables["feedback"]
    assert fb.select("user_id", "movie_id").distinct().count() == fb.count()
    shows = changes.schedule_showtimes(t).tables["showtimes"].filter("status = 'scheduled'")
    assert shows.select("screen_id", "show_date", "start_time").distinct().count() == shows.count()
    movies = changes.import_movies(t).tables["movies"]
    added = changes.import_movies(t).outcomes.filter("accepted").count()
    assert movies.count() == t.movies.count() + added


def test_posted_bookings_are_consistent(tables001, tmp_path):
    t = tables001
    res = bk.process_booking_requests(t, str(tmp_path))
    b, items, pays = res.tables["bookings"], res.tables["booking_items"], res.tables["payments"]
    assert items.select("showtime_id", "seat_id").distinct().count() == items.count()
    assert b.select("id").distinct().count() == b.count()
    assert items.select("id").distinct().count() == items.count()
    joined = b.join(pays, b["id"] == pays["booking_id"])
    assert joined.filter(F.col("amount") != F.col("total_amount")).count() == 0
    accepted = res.outcomes.filter("accepted").count()
    assert b.count() == t.bookings.count() + accepted
    posted = res.tables["posted"]
    refs = posted.select("reference", "transaction_reference", "created_at").distinct().collect()
    assert all(r.reference.startswith("CV-" + r.created_at.strftime("%y%m%d") + "-") and len(r.reference) == 16
               for r in refs)
    assert all(r.transaction_reference.startswith("PAY-") and len(r.transaction_reference) == 14 for r in refs)
    again = bk.process_booking_requests(t, str(tmp_path / "again")).outcomes
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, res.outcomes.collect()))


def test_cancellations_release_items_and_refund(tables001):
    t = tables001
    res = bk.cancel_bookings(t)
    done = res.outcomes.filter("accepted").select("booking_id")
    assert res.tables["booking_items"].join(done, "booking_id").count() == 0
    pays = res.tables["payments"].join(done, "booking_id")
    assert pays.filter("status <> 'refunded'").count() == 0
    b = res.tables["bookings"].join(done.withColumnRenamed("booking_id", "id"), "id")
    assert b.filter("status <> 'cancelled' or cancelled_at is null").count() == 0
    assert res.outcomes.filter("accepted").select("booking_id").distinct().count() == done.count()

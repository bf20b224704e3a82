"""The whole-log replay: one outcome per distinct request and consistent final tables."""

from pyspark.sql import functions as F

from marquee.operators.validation import eligibility
from marquee.plans import replay as plan
from marquee.plans.replay import replay
from marquee.sources import requests as rq
from marquee.sources.tables import Tables
from marquee.streaming import ledger
from tests.builders import TS, book_body, movie, request, screen, seats_for, show, tables, user


def test_replay_gives_one_outcome_per_request_and_consistent_tables(spark, sf0001_dir, tmp_path):
    t = Tables.load(spark, sf0001_dir)
    outcomes, final = replay(t, str(tmp_path / "run"))
    envelope = rq.read_requests(t.api_requests)
    got = {r.request_id: r.kind for r in outcomes.collect()}
    want = {r.request_id: r.kind for r in envelope.collect()}
    assert got == want
    items = final.booking_items
    assert items.count() == items.select("showtime_id", "seat_id").distinct().count()
    users = final.users
    assert users.select(F.lower("email")).distinct().count() == users.count()
    fb = final.feedback
    assert fb.select("user_id", "movie_id").distinct().count() == fb.count()
    assert final.bookings.count() >= t.bookings.count()
    pays = final.payments.join(final.bookings, final.payments["booking_id"] == final.bookings["id"])
    assert pays.filter(F.col("amount") != F.col("total_amount")).count() == 0
    shows = final.showtimes.filter("status = 'scheduled'")
    assert shows.select("screen_id", "show_date", "start_time").distinct().count() == shows.count()


def test_requests_see_only_what_exists_at_their_time(spark, tmp_path, monkeypatch):
    plans = []

    def checked(t, baskets):
        plans.append(baskets._jdf.queryExecution().optimizedPlan().toString())
        return eligibility(t, baskets)

    for module in (plan, ledger):
        monkeypatch.setattr(module, "eligibility", checked)
    review = {"movie_id": 1, "rating": 5, "comment": "good"}
    log = [
        request(1, "POST", "feedback", review, user_id=1),
        request(2, "DELETE", "admin/movies/1"),
        request(3, "POST", "feedback", review, user_id=2),
        request(4, "POST", "bookings", book_body(1, [1001]), user_id=1),
        request(5, "POST", "bookings", book_body(2, [1001]), user_id=1),
        request(6, "DELETE", "admin/movies/2"),
        request(7, "PATCH", "admin/featured-movie", {"movie_id": 1}),
        request(8, "POST", "bookings", book_body(2, [1002]), user_id=14),  # account 14 signs up with request 12
        request(9, "PATCH", "admin/feedback/1/status", {"status": "approved"}),
        request(10, "POST", "bookings", book_body(2, [1003]), user_id=2, ts=TS),  # sent first, arrived last
        request(11, "POST", "bookings", book_body(2, [1003]), user_id=1),
        request(12, "POST", "auth/register", {"first_name": "A", "last_name": "B", "email": "new@example.com"}),
        request(13, "POST", "bookings", book_body(2, [1004]), user_id=14),
    ]
    t = tables(spark, users=[user(1), user(2)], movies=[movie(1), movie(2)], screens=[screen(1)],
               seats=seats_for(1), showtimes=[show(1), show(2, movie_id=2, start="16:00:00")], api_requests=log)
    outcomes, final = replay(t, str(tmp_path / "run"))
    assert {r.request_id: r.reason for r in outcomes.collect()} == {
        1: None, 2: None, 3: "unknown_reference", 4: "showtime_unavailable", 5: None, 6: "has_bookings",
        7: "not_now_showing", 8: "not_customer", 9: "not_found", 10: None, 11: "seat_taken", 12: None, 13: None}
    assert [r.id for r in final.movies.collect()] == [2] and final.feedback.count() == 0
    assert [r.id for r in final.showtimes.collect()] == [2]
    assert len(plans) == 2 and not any("from_json" in text for text in plans)  # bodies are read once, before the checks

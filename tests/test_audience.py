"""Sessions, suggestions, forecasts, called-off shows and movie versions against plain models and their laws."""

import datetime as dt
import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.operators import audience, history, refunds
from marquee.sources.tables import Tables
from tests.builders import TS, d, movie, request, screen, seats_for, show, tables, user
from tests.conftest import data_root
from tests.oracle import duckdb_rows


def test_sessions_equal_a_walk_through_each_account(spark):
    rng = random.Random(5)
    routes = [("POST", "bookings"), ("PATCH", "profile"), ("POST", "nowhere"), ("POST", "feedback")]
    log = [request(i, *rng.choice(routes), user_id=rng.choice([1, 2, None]),
                   ts=TS + dt.timedelta(minutes=rng.choice([5, 10, 30, 31]) * rng.randrange(60)))
           for i in range(1, 160)]
    got = audience.account_activity_sessions(tables(spark, api_requests=log + log[:20])).collect()
    per_user = defaultdict(list)
    for r in sorted(log, key=lambda r: r["ts"]):
        if r["user_id"]:
            seen = per_user[r["user_id"]]
            if not seen or r["ts"] - seen[-1][-1]["ts"] > dt.timedelta(minutes=30):
                seen.append([])
            seen[-1].append(r)
    want = set()
    for uid, sessions in per_user.items():
        for s in sessions:
            gaps = [(b["ts"] - a["ts"]).total_seconds() for a, b in zip(s, s[1:])]
            want.add((uid, s[0]["ts"], s[-1]["ts"], len(s), len({r["route"] for r in s}),
                      sum(r["route"] == "bookings" for r in s), min(gaps, default=None)))
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_suggestions_are_new_to_the_customer_and_hit_as_often_as_popular_films(tables001):
    t = tables001
    got = audience.movie_recommendations(t).collect()
    per_user = defaultdict(list)
    for r in sorted(got, key=lambda r: r.position):
        per_user[r.user_id].append(r)
    shows = t.showtimes.select(F.col("id").alias("showtime_id"), "movie_id")
    booked = t.bookings.where("status = 'confirmed'").join(shows, "showtime_id").select("id", "user_id", "movie_id").collect()
    learnt = {(b.user_id, b.movie_id) for b in booked if b.id % 5}
    assert set(per_user) == {u for u, _ in learnt}
    for uid, rows in per_user.items():
        assert [r.position for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
        assert not {(uid, r.movie_id) for r in rows} & learnt
    assert {(r.user_id, r.movie_id) for r in got} & {(b.user_id, b.movie_id) for b in booked if b.id % 5 == 0}


def test_forecast_keeps_its_bounds_and_beats_the_seats_known(tables001):
    t = tables001
    got = audience.attendance_forecast(t)
    final = t.booking_items.groupBy("showtime_id").agg(F.count(F.lit(1)).alias("final"))
    size = t.showtimes.join(t.screens.select(F.col("id").alias("screen_id"), "total_seats"), "screen_id").select(
        F.col("id").alias("showtime_id"), "total_seats")
    rows = got.join(final, "showtime_id", "left").join(size, "showtime_id").fillna(0, ["final"]).collect()
    assert all(r.known_seats <= r.forecast <= max(r.total_seats, r.known_seats) for r in rows)
    held = [r for r in rows if r.in_holdout]
    assert len(held) >= 100
    assert sum(abs(r.forecast - r.final) for r in held) <= 0.75 * sum(abs(r.known_seats - r.final) for r in held)


def test_no_past_shows_leave_the_known_seats(spark):
    t = tables(spark, movies=[movie(1)], screens=[screen(1)], showtimes=[show(1)],
               bookings=[{"id": 1, "showtime_id": 1, "user_id": 1, "status": "confirmed", "created_at": TS}],
               booking_items=[{"id": 1, "booking_id": 1, "showtime_id": 1, "seat_id": 1001}])
    assert [tuple(r) for r in audience.attendance_forecast(t).collect()] == [(1, False, 1, 1.0)]


def test_calling_off_shows(spark):
    def booking(i, show_id, status="confirmed"):
        return {"id": i, "showtime_id": show_id, "user_id": i, "status": status, "total_amount": d("1150"),
                "created_at": TS, "reference": "r"}

    t = tables(
        spark, users=[user(1), user(3)], movies=[movie(1)],
        screens=[screen(1, is_active=False), screen(2)], seats=seats_for(1) + seats_for(2),
        showtimes=[show(1), show(2, screen_id=2), show(3, date=dt.date(2027, 1, 9)), show(4, start="16:00:00")],
        bookings=[booking(1, 1), booking(2, 1), booking(3, 2), booking(4, 3), booking(5, 1, "cancelled")],
        booking_items=[{"id": i, "booking_id": i, "showtime_id": s, "seat_id": 1000 + i}
                       for i, s in [(1, 1), (2, 1), (3, 2), (4, 3)]],
        payments=[{"booking_id": i, "amount": d("1150"), "status": s}
                  for i, s in [(1, "paid"), (3, "paid"), (4, "paid"), (5, "refunded")]])
    told = refunds.customers_to_tell(t)
    assert sorted(tuple(r) for r in told.collect()) == [
        (1, 1, 1, "u1@example.com", None, d("1150.00")), (2, 1, 2, None, None, d("0.00"))]
    after = t.replace(**refunds.call_off_shows(t, told).tables)
    status = {r.id: r.status for r in after.showtimes.collect()}
    assert status == {1: "cancelled", 2: "scheduled", 3: "scheduled", 4: "cancelled"}
    assert {r.id for r in after.bookings.where("status = 'cancelled'").collect()} == {1, 2, 5}
    assert {r.booking_id for r in after.booking_items.collect()} == {3, 4}
    assert {r.booking_id: r.status for r in after.payments.collect()} == {
        1: "refunded", 3: "paid", 4: "paid", 5: "refunded"}
    assert refunds.customers_to_tell(after).count() == 0


@pytest.mark.parametrize("tables_dir", ["sf001_dir", "odd_dir"])
def test_movie_versions_run_without_gaps(spark, request, tables_dir):
    t = Tables.load(spark, request.getfixturevalue(tables_dir))
    per_movie = defaultdict(list)
    for r in history.movie_history(t).collect():
        per_movie[r.movie_id].append(r)
    assert set(per_movie) == {r.id for r in t.movies.collect()}
    for rows in per_movie.values():
        rows.sort(key=lambda r: r.version)
        assert [r.version for r in rows] == list(range(len(rows)))
        assert rows[0].changed == [] and rows[0].valid_from is None
        assert all(a.valid_to == b.valid_from for a, b in zip(rows, rows[1:]))


def test_movie_history_ends_with_the_deletion(spark):
    def edit(rid, **fields):
        body = {"title": "Movie 1", "description": "d", "duration_minutes": 100, "language": "English",
                "age_rating": "PG-13", "release_date": "2026-01-01", "status": "now_showing", "poster_url": "p.jpg"}
        return request(rid, "PUT", "admin/movies/1", body | fields, user_id=9)

    t = tables(spark, movies=[movie(1), movie(2)], api_requests=[
        edit(1, title="New"), edit(2, title="New"), edit(3, title=""), request(4, "DELETE", "admin/movies/1"),
        edit(5, title="Too late")])
    rows = history.movie_history(t).where("movie_id = 1").orderBy("version").collect()
    assert [(r.version, r.request_id, r.title) for r in rows] == [(0, None, "Movie 1"), (1, 1, "New"), (2, 2, "New")]
    assert "title" in rows[1].changed and rows[2].changed == []
    assert rows[2].valid_to == TS + dt.timedelta(seconds=4)


@pytest.mark.parametrize("busy", [0, 1, 4])
def test_also_booked_is_the_same_whoever_counts_as_busy(spark, tmp_path, monkeypatch, busy):
    monkeypatch.setattr(audience, "BUSY_ACCOUNTS", busy)
    films = range(1, 61)
    booked = [(uid, film) for uid in range(1, 7) for film in films if film % uid == 0]
    booked += [(uid, film) for uid in range(7, 60) for film in (uid, uid % 7 + 1)]
    t = tables(spark, movies=[movie(i) for i in films], showtimes=[show(i, movie_id=i) for i in films],
               bookings=[{"id": i, "user_id": uid, "showtime_id": film, "status": "confirmed"}
                         for i, (uid, film) in enumerate(booked)])
    for name in ("movies", "showtimes", "bookings"):
        t[name].coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    sql = audience.ALSO_BOOKED_SQL
    for name in ("movies", "showtimes", "bookings"):
        sql = re.sub(rf"\b{name}\b", f"read_parquet('{tmp_path}/{name}.parquet/*.parquet')", sql)
    _, want = duckdb_rows(os.path.join(data_root(), "sf0.001"), sql)
    assert want and sorted(tuple(r)[:4] for r in audience.also_booked(t).collect()) == sorted(r[:4] for r in want)

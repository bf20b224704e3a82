"""Seat admission equals deciding requests one at a time, per show, in (ts, request_id) order."""

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.operators import bookings as bk
from marquee.operators.validation import clean_booking_requests, eligibility
from marquee.sources import requests as rq


def one_at_a_time(requests, sold):
    """Independent model: requests as (request_id, ts, showtime_id, seats); sold as {(show, seat)}."""
    held = set(sold)
    accepted = {}
    for rid, _ts, show, seats in sorted(requests, key=lambda r: (r[1], r[0])):
        pairs = {(show, s) for s in seats}
        ok = not (pairs & held)
        if ok:
            held |= pairs
        accepted[rid] = ok
    return accepted


def test_admission_matches_one_at_a_time_on_tables(tables001, tmp_path):
    t = tables001
    cleaned = clean_booking_requests(rq.book_requests(t.api_requests))
    eligible = eligibility(t, cleaned).filter(F.col("reason").isNull()).select(
        "request_id", "ts", "showtime_id", "seat_ids")
    got = {r.request_id: r.accepted for r in bk.admit_seats(eligible, t.booking_items, str(tmp_path)).collect()}
    reqs = [(r.request_id, r.ts, r.showtime_id, list(r.seat_ids)) for r in eligible.collect()]
    sold = {(r.showtime_id, r.seat_id) for r in t.booking_items.select("showtime_id", "seat_id").collect()}
    want = one_at_a_time(reqs, sold)
    assert got == want
    assert 0 < sum(want.values()) < len(want)


def test_admitted_requests_never_share_a_seat(tables001, tmp_path):
    decided = bk.admission(tables001, str(tmp_path))
    pairs = decided.filter("accepted").select("showtime_id", F.explode("seat_ids").alias("seat_id"))
    assert pairs.count() == pairs.distinct().count()
    sold = tables001.booking_items.select("showtime_id", "seat_id")
    assert pairs.join(sold, ["showtime_id", "seat_id"]).count() == 0


def test_bodies_are_read_before_the_checks(tables001, tmp_path, monkeypatch):
    plans = []

    def checked(t, baskets):
        plans.append(baskets._jdf.queryExecution().optimizedPlan().toString())
        return eligibility(t, baskets)

    monkeypatch.setattr(bk, "eligibility", checked)
    bk.admission(tables001, str(tmp_path))
    assert len(plans) == 1 and "from_json" not in plans[0]  # the checks join the requests several times


def test_long_chains_of_overlapping_baskets(spark, tmp_path):
    t0 = dt.datetime(2027, 1, 10, 10, 0, 0)
    rows = [(i, t0 + dt.timedelta(seconds=i), 1, [i, i + 1]) for i in range(1, 13)]
    df = spark.createDataFrame(rows, "request_id bigint, ts timestamp_ntz, showtime_id bigint, seat_ids array<bigint>")
    sold = spark.createDataFrame([(1, 5)], "showtime_id bigint, seat_id bigint")
    got = {r.request_id: r.accepted for r in bk.admit_seats(df, sold, str(tmp_path)).collect()}
    assert got == one_at_a_time([(r[0], r[1], r[2], r[3]) for r in rows], {(1, 5)})


request_lists = st.lists(
    st.tuples(st.integers(0, 5), st.integers(1, 2), st.sets(st.integers(1, 6), min_size=1, max_size=3)),
    min_size=1, max_size=14)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(reqs=request_lists, sold=st.sets(st.tuples(st.integers(1, 2), st.integers(1, 6)), max_size=3))
def test_any_request_mix_matches_one_at_a_time(spark, tmp_path_factory, reqs, sold):
    t0 = dt.datetime(2027, 1, 10, 10, 0, 0)
    rows = [(i + 1, t0 + dt.timedelta(minutes=m), show, sorted(seats)) for i, (m, show, seats) in enumerate(reqs)]
    df = spark.createDataFrame(rows, "request_id bigint, ts timestamp_ntz, showtime_id bigint, seat_ids array<bigint>")
    sold_df = spark.createDataFrame(sorted(sold), "showtime_id bigint, seat_id bigint")
    work = tmp_path_factory.mktemp("rounds")
    got = {r.request_id: r.accepted for r in bk.admit_seats(df, sold_df, str(work)).collect()}
    assert got == one_at_a_time(rows, sold)


def test_seats_given_back_go_to_later_requests(spark, tmp_path):
    """Random requests, each with a moment (or none) at which its booking is cancelled, decided one by one."""
    rng = random.Random(11)
    requests, sold, want = [], [], {}
    for show in range(60):
        held = {}  # seat: when it is free again
        for seat in rng.sample(range(1, 6), 2):
            free = rng.choice([None, show * 100 + rng.randint(1, 40)])
            sold.append((show, seat, free and (free,)))
            held[seat] = free or 1 << 60
        for at in range(show * 100, show * 100 + 40):
            seats = rng.sample(range(1, 6), rng.randint(1, 3))
            free = rng.choice([None, at + rng.randint(1, 15)])
            requests.append((at, show, seats, free and (free,)))
            want[at] = all(held.get(s, -1) <= at for s in seats)
            if want[at]:
                held.update(dict.fromkeys(seats, free or 1 << 60))
    key = "free_at struct<request_id: bigint>"
    requests = spark.createDataFrame(requests, f"request_id bigint, showtime_id bigint, seat_ids array<bigint>, {key}")
    sold = spark.createDataFrame(sold, f"showtime_id bigint, seat_id bigint, {key}")
    got = bk.admit_seats(requests, sold, str(tmp_path / "work"), F.struct("request_id"))
    assert {r.request_id: r.accepted for r in got.collect()} == want

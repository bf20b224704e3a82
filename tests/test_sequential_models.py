"""Bulk change jobs equal independent models that apply the log's requests one at a time in order."""

import datetime as dt
import json
import re

import pytest

from marquee.operators import bookings as bk
from marquee.operators import changes
from marquee.sources import requests as rq

TRIM = " \t\n\r\x00\x0b"


def body(text):
    try:
        value = json.loads(text) if text is not None else None
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def lenient(v, default=0):
    if v is None:
        return default
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return int(v)
    m = re.match(r"^[+-]?[0-9]+", str(v))
    return int(m.group(0)) if m else default


def trim(v):
    return None if v is None else text(v).strip(TRIM)


@pytest.fixture(scope="module")
def log(tables001):
    kinds = {r.request_id: r.kind for r in rq.read_requests(tables001.api_requests).collect()}
    rows = tables001.api_requests.dropDuplicates(["request_id"]).collect()
    return sorted(((r.ts, r.request_id, kinds[r.request_id], r) for r in rows), key=lambda x: (x[0], x[1]))


def test_import_customers_one_by_one(tables001, log):
    taken = {(r.email or "").strip(TRIM).lower() for r in tables001.users.collect()}
    want = {}
    for _, rid, kind, r in log:
        if kind != "register":
            continue
        b = body(r.body)
        first, last = trim(b.get("first_name")) or "", trim(b.get("last_name")) or ""
        email = (trim(b.get("email")) or "").lower()
        if not first or not last or not email:
            want[rid] = "missing_required"
        elif email in taken:
            want[rid] = "duplicate_email"
        else:
            taken.add(email)
            want[rid] = None
    got = {r.request_id: r.reason for r in changes.import_customers(tables001).outcomes.collect()}
    assert got == want


def test_schedule_showtimes_one_by_one(tables001, log):
    t = tables001
    movies = {r.id for r in t.movies.collect()}
    screens = {r.id for r in t.screens.collect()}
    held = {(r.screen_id, r.show_date.isoformat(), r.start_time) for r in t.showtimes.collect()
            if r.status == "scheduled"}
    want = {}
    for _, rid, kind, r in log:
        if kind != "showtime_create":
            continue
        b = body(r.body)
        start = trim(b.get("start_time")) or ""
        date = trim(b.get("show_date")) or ""
        movie, screen = lenient(b.get("movie_id")), lenient(b.get("screen_id"))
        m = re.match(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text(b.get("base_price")) or "")
        price = float(m.group(0)) if m else 0.0
        stored_start = start + ":00" if len(start) == 5 else start
        try:
            real_date = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date) and dt.date.fromisoformat(date)
        except ValueError:
            real_date = None
        if start[:5] not in ("08:00", "12:00", "16:00", "21:00"):
            want[rid] = "invalid_slot"
        elif movie < 1 or screen < 1 or not date or price <= 0:
            want[rid] = "missing_required"
        elif not real_date:
            want[rid] = "invalid_date"
        elif movie not in movies or screen not in screens:
            want[rid] = "unknown_reference"
        elif (screen, date, stored_start) in held:
            want[rid] = "slot_conflict"
        else:
            held.add((screen, date, stored_start))
            want[rid] = None
    got = {r.request_id: r.reason for r in changes.schedule_showtimes(t).outcomes.collect()}
    assert got == want


def test_upsert_reviews_one_by_one(tables001, log):
    t = tables001
    customers = {r.id for r in t.users.collect() if r.role_id == 2}
    movies = {r.id for r in t.movies.collect()}
    ids = {(r.user_id, r.movie_id): r.id for r in t.feedback.collect()}
    base = max(r.id for r in t.feedback.collect())
    want = {}
    for _, rid, kind, r in log:
        if kind != "review":
            continue
        b = body(r.body)
        rating, comment, movie = lenient(b.get("rating")), trim(b.get("comment")) or "", lenient(b.get("movie_id"))
        if r.user_id not in customers:
            want[rid] = ("not_customer", None, None)
        elif not 1 <= rating <= 5:
            want[rid] = ("invalid_rating", None, None)
        elif not comment:
            want[rid] = ("empty_comment", None, None)
        elif movie not in movies:
            want[rid] = ("unknown_reference", None, None)
        elif (r.user_id, movie) in ids:
            want[rid] = (None, ids[(r.user_id, movie)], False)
        else:
            ids[(r.user_id, movie)] = base + rid
            want[rid] = (None, base + rid, True)
    got = {r.request_id: (r.reason, r.feedback_id, r.is_new) for r in changes.upsert_reviews(t).outcomes.collect()}
    assert got == want


def test_cancel_bookings_one_by_one(tables001, log):
    t = tables001
    customers = {r.id for r in t.users.collect() if r.role_id == 2}
    starts = {r.id: dt.datetime.combine(r.show_date, dt.time.fromisoformat(r.start_time))
              for r in t.showtimes.collect()}
    bookings = {r.id: [r.user_id, r.showtime_id, r.status] for r in t.bookings.collect()}
    want = {}
    for _, rid, kind, r in log:
        if kind != "cancel":
            continue
        b = int(re.search(r"[0-9]+", r.route).group(0))
        info = bookings.get(b)
        if r.user_id not in customers:
            want[rid] = "not_customer"
        elif info is None or info[0] != r.user_id or info[2] != "confirmed":
            want[rid] = "not_cancellable"
        elif not (info[1] in starts and starts[info[1]] > r.ts + dt.timedelta(hours=2)):
            want[rid] = "too_late"
        else:
            info[2] = "cancelled"
            want[rid] = None
    got = {r.request_id: r.reason for r in bk.cancel_bookings(t).outcomes.collect()}
    assert got == want


def test_update_profiles_one_by_one(tables001, log):
    t = tables001
    users = {r.id: [r.role_id, r.first_name, r.last_name, r.phone] for r in t.users.collect()}
    want = {}
    for _, rid, kind, r in log:
        if kind != "profile":
            continue
        b = body(r.body)
        first, last = trim(b.get("first_name")) or "", trim(b.get("last_name")) or ""
        phone = trim(b.get("phone")) or None
        if r.user_id not in users or users[r.user_id][0] != 2:
            want[rid] = "not_customer"
        elif not first or not last:
            want[rid] = "missing_required"
        else:
            users[r.user_id][1:] = [first, last, phone]
            want[rid] = None
    res = changes.update_profiles(t)
    assert {r.request_id: r.reason for r in res.outcomes.collect()} == want
    final = {r.id: [r.role_id, r.first_name, r.last_name, r.phone] for r in res.tables["users"].collect()}
    assert final == users

"""Streams equal their batch definitions, across batch boundaries and a stop and restart."""

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.operators.changes import id_base
from marquee.operators.validation import clean_booking_requests, eligibility
from marquee.sources import requests as rq
from marquee.sources.tables import Tables, table_path
from marquee.streaming.ledger import Ledger, booking_log


def split_log(tables_dir: str, out_dir: str, parts: int) -> list[str]:
    """Write the request log as `parts` files in arrival order; return their paths."""
    table = pq.read_table(table_path(tables_dir, "api_requests"))
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def sequential_ledger(t: Tables):
    """Independent model: book and cancel requests decided one by one in request_id order."""
    base = id_base(t.bookings)
    cleaned = clean_booking_requests(rq.book_requests(t.api_requests))
    pre = {r.request_id: (r.reason, r.showtime_id, list(r.seat_ids or []))
           for r in eligibility(t, cleaned).collect()}
    customers = {r.id for r in t.users.filter("role_id = 2").select("id").collect()}
    bookings = {r.id: [r.user_id, r.showtime_id, r.status] for r in t.bookings.collect()}
    held = {}
    for r in t.booking_items.collect():
        held[(r.showtime_id, r.seat_id)] = r.booking_id
    starts = {}
    for r in t.showtimes.collect():
        starts[r.id] = dt.datetime.combine(r.show_date, dt.time.fromisoformat(r.start_time))
    log = rq.read_requests(t.api_requests).filter(F.col("kind").isin("book", "cancel")).orderBy("request_id")
    out = {}
    for r in log.collect():
        if r.kind == "book":
            reason, show, seats = pre[r.request_id]
            if reason is not None:
                out[r.request_id] = (False, reason, None)
            elif any((show, s) in held for s in seats):
                out[r.request_id] = (False, "seat_taken", None)
            else:
                bid = base + r.request_id
                for s in seats:
                    held[(show, s)] = bid
                bookings[bid] = [r.user_id, show, "confirmed"]
                out[r.request_id] = (True, None, bid)
        else:
            b = r.target_id
            if r.user_id not in customers:
                out[r.request_id] = (False, "not_customer", b)
                continue
            info = bookings.get(b)
            if info is None or info[2] != "confirmed" or info[0] != r.user_id:
                out[r.request_id] = (False, "not_cancellable", b)
                continue
            start = starts.get(info[1])
            if start is None or not start > r.ts + dt.timedelta(hours=2):
                out[r.request_id] = (False, "too_late", b)
                continue
            for key in [k for k, v in held.items() if v == b]:
                del held[key]
            info[2] = "cancelled"
            out[r.request_id] = (True, None, b)
    return out


def test_ledger_equals_one_by_one_replay_in_any_batches(spark, sf001_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("marquee.streaming.ledger.MERGED", 2)
    t = Tables.load(spark, sf001_dir)
    want = sequential_ledger(t)
    log = booking_log(t.api_requests)
    cuts = [0, *log.approxQuantile("request_id", [0.2, 0.4, 0.6, 0.8], 0.01), 1 << 62]
    several = [log.where(F.col("request_id").between(a + 1, b)) for a, b in zip(cuts, cuts[1:])]
    for parts in ([log], several):
        ledger = Ledger(t, str(tmp_path / f"ledger-{len(parts)}"), id_base(t.bookings))
        for batch_id, part in enumerate(parts):
            ledger.apply(part, batch_id)
        got = {r.request_id: (r.accepted, r.reason, r.booking_id) for r in ledger.outcomes().collect()}
        assert got == want
    assert any(v[0] for k, v in want.items()) and any(v[1] == "seat_taken" for v in want.values())

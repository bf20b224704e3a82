"""Small hand-built tables for edge-case tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import SparkSession

from marquee.sources.tables import TABLE_NAMES, Tables, table_schema

TS = dt.datetime(2027, 1, 10, 10, 0, 0)


def d(x) -> Decimal:
    return Decimal(str(x))


def tables(spark: SparkSession, **rows) -> Tables:
    """Tables from lists of dicts; missing tables are empty, missing columns null."""
    frames = {}
    for name in TABLE_NAMES:
        schema = table_schema(name)
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(data, schema)
    return Tables.of(spark, frames)


def request(rid: int, method: str, route: str, body=None, user_id=None, ts: dt.datetime | None = None) -> dict:
    """One request log row; a dict body is written as JSON, a str body as it is."""
    text = json.dumps(body) if isinstance(body, (dict, list)) else body
    return {"request_id": rid, "ts": ts or TS + dt.timedelta(seconds=rid), "user_id": user_id, "method": method,
            "route": route, "body": text}


def user(uid: int, role_id: int = 2, **kw) -> dict:
    base = {"id": uid, "role_id": role_id, "first_name": f"F{uid}", "last_name": f"L{uid}",
            "email": f"u{uid}@example.com", "phone": None, "is_active": True, "created_at": TS}
    base.update(kw)
    return base


def movie(mid: int, **kw) -> dict:
    base = {"id": mid, "title": f"Movie {mid}", "description": "d", "duration_minutes": 100, "language": "English",
            "age_rating": "PG-13", "release_date": dt.date(2026, 1, 1), "status": "now_showing",
            "poster_url": "p.jpg", "backdrop_url": None, "trailer_url": None}
    base.update(kw)
    return base


def screen(sid: int, rows: int = 2, per_row: int = 5, **kw) -> dict:
    base = {"id": sid, "name": f"Screen {sid}", "screen_type": "Standard", "total_seats": rows * per_row,
            "is_active": True}
    base.update(kw)
    return base


def seats_for(sid: int, rows: int = 2, per_row: int = 5) -> list[dict]:
    out = []
    for r in range(rows):
        for n in range(1, per_row + 1):
            premium = r >= rows - 2
            out.append({"id": sid * 1000 + r * 30 + n, "screen_id": sid, "row_label": chr(65 + r), "seat_number": n,
                        "seat_type": "premium" if premium else "standard",
                        "price_multiplier": d("1.30") if premium else d("1.00"), "is_active": True})
    return out


def show(shid: int, movie_id: int = 1, screen_id: int = 1, date=dt.date(2027, 1, 12), start="21:00:00",
         price="1000.00", status="scheduled") -> dict:
    return {"id": shid, "movie_id": movie_id, "screen_id": screen_id, "show_date": date, "start_time": start,
            "base_price": d(price), "status": status}


def book_body(showtime_id, seats, method="visa", name="Pat Doe", last4="1234") -> dict:
    return {"showtime_id": showtime_id, "seat_ids": seats,
            "payment": {"method": method, "cardholder_name": name, "card_last_four": last4}}

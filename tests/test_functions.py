"""Column helpers: lenient numbers, trimming, dates and global positions."""

import json
import random

from pyspark.sql import functions as F

from marquee.functions.ordering import with_global_position
from marquee.functions.text import clean_text, lenient_decimal, lenient_int, like_pattern, strict_date
from marquee.sources.requests import (
    book_requests, classify, register_requests, showtime_requests, without_passwords,
)


def test_lenient_numbers(spark):
    raw = ["12abc", "-7", "+4x", "3.9", "-3.9", "1e3", "abc", "", None, " 12", "0012", "131 min", "1000.0", "1.5E3", "9" * 30]
    df = spark.createDataFrame([(r,) for r in raw], "r string")
    got = [row.v for row in df.select(lenient_int("r").alias("v")).collect()]
    assert got == [12, -7, 4, 3, -3, 1, 0, 0, 0, 0, 12, 131, 1000, 1, 0]
    dec = [str(row.v) for row in df.select(lenient_decimal("r").alias("v")).collect()]
    assert dec[:5] == ["12.00", "-7.00", "4.00", "3.90", "-3.90"] and dec[6] == "0.00"


def test_trim_dates_and_patterns(spark):
    df = spark.createDataFrame([(" \t\nx\x00\x0b ", "2027-02-29"), ("y", "2028-02-29")], "s string, d string")
    rows = df.select(clean_text("s").alias("s"), strict_date("d").alias("d")).collect()
    assert [r.s for r in rows] == ["x", "y"]
    assert rows[0].d is None and str(rows[1].d) == "2028-02-29"
    assert like_pattern("a\\%b\\c_") == "%a\\%bc_%"


def test_global_position_equals_a_sort(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(0, 5), rng.choice(["b", "a", "c"])) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, k int, s string")
    order = [F.col("k").asc(), F.col("s").desc(), F.col("id").desc()]
    got = {r.id: r.pos for r in with_global_position(df, order, "pos").collect()}
    want = sorted(rows, key=lambda r: (r[1], [-ord(c) for c in r[2]], -r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(want)}


def test_bodies_are_strict_json_objects(spark):
    good = ['{"a":1}', '{"a":[{"b":1} ]}', ' {"a":[1,{"b":2}]} ', "{}"]
    bad = ['{"a":1}]garbage', '{"a":1} ] {}', '{"a":1}}', '{"a":1},"b":[{}]', '{"a":1} xyz', "{'a':1}", '{"a":NaN}', "null", None, "", "5", "[1]", '{"a":1},{"b":2}', '{"a":']
    df = spark.createDataFrame([("POST", "bookings", b) for b in good + bad], "method string, route string, body string")
    assert {r.body for r in classify(df).collect() if r.body_ok} == set(good)


def test_seat_lists_and_large_ids(spark):
    bodies = ['{"seat_ids":"[1,2]","showtime_id":9007199254740993}', '{"seat_ids":[1,"2",null],"showtime_id":"7"}',
              '{"seat_ids":5}']
    df = spark.createDataFrame([(i, None, 1, "POST", "bookings", b) for i, b in enumerate(bodies)],
                               "request_id bigint, ts timestamp_ntz, user_id bigint, method string, route string, body string")
    rows = book_requests(df).orderBy("request_id").select("seat_ids_raw", lenient_int("showtime_raw").alias("show")).collect()
    assert [r.seat_ids_raw for r in rows] == [None, ["1", "2", None], None]
    assert [r.show for r in rows] == [9007199254740993, 7, 0]


LOG = "request_id bigint, ts timestamp_ntz, user_id bigint, method string, route string, body string"


def test_numbers_keep_their_json_type(spark):
    bodies = ['{"showtime_id":1e20,"seat_ids":[2e30,"1.5E3",1.5e3,4e400,-3.9]}', '{"showtime_id":"1.5E3"}',
              '{"showtime_id":1.5E3}', '{"showtime_id":true}', '{"showtime_id":[5]}', '{"showtime_id":null}']
    df = spark.createDataFrame([(i, None, 1, "POST", "bookings", b) for i, b in enumerate(bodies)], LOG)
    rows = book_requests(df).orderBy("request_id").select(
        lenient_int("showtime_raw").alias("show"), F.transform("seat_ids_raw", lambda s: lenient_int(s)).alias("seats")).collect()
    assert [r.show for r in rows] == [0, 1, 1500, 0, 0, 0]
    assert rows[0].seats == [0, 1, 1500, 0, -3]


def test_prices_that_do_not_fit_are_refused(spark):
    bodies = [f'{{"base_price":{p}}}' for p in ("1e40", "1e20", '"1e40"', "950.555", '"12.5 LKR"')]
    df = spark.createDataFrame([(i, None, 1, "POST", "admin/showtimes", b) for i, b in enumerate(bodies)], LOG)
    rows = showtime_requests(df).orderBy("request_id").select("base_price", "above_zero").collect()
    assert [(r.base_price is None or not r.above_zero) for r in rows] == [True, True, False, False, False]
    assert [str(r.base_price) for r in rows[2:]] == ["1.00", "950.56", "12.50"]


def test_sign_ups_are_stored_without_passwords(spark):
    # The passwords are made up for this test.
    bodies = ['{"email":"a@b.c","password":"hunter-two","phone":null,"n":1.50}', '{"password":"hunter-two"', None]
    df = spark.createDataFrame([(i, None, None, "POST", "auth/register", b) for i, b in enumerate(bodies)], LOG)
    rows = without_passwords(classify(df)).orderBy("request_id").collect()
    assert "hunter" not in str(rows) and json.loads(rows[0].body)["email"] == "a@b.c"
    assert register_requests(without_passwords(classify(df))).orderBy("request_id").first().email == "a@b.c"


def test_positions_are_exact_beyond_the_range_sample(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        keys = spark.range(200_000).withColumn("key", F.xxhash64("id"))
        placed = with_global_position(keys, [F.col("key"), F.col("id")]).orderBy("key", "id")
        assert [r.position for r in placed.select("position").collect()] == list(range(1, 200_001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)

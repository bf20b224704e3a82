"""Edge cases on small hand-built tables: rounding, ordering, fallbacks and rule precedence."""

import datetime as dt
import re
from decimal import Decimal

from marquee.operators import catalog, changes, customers, pricing, reports, validation
from marquee.operators import bookings as bk
from marquee.sources import requests as rq
from tests.builders import TS, book_body, d, movie, request, screen, seats_for, show, tables, user


def test_genre_label_is_distinct_sorted_or_null(spark):
    t = tables(spark, movies=[movie(1), movie(2)], movie_genres=[
        {"movie_id": 1, "genre_id": 3, "genre_name": "Drama"},
        {"movie_id": 1, "genre_id": 1, "genre_name": "Action"},
        {"movie_id": 1, "genre_id": 3, "genre_name": "Drama"},
        {"movie_id": 9, "genre_id": 1, "genre_name": "Action"},
    ])
    got = {r.movie_id: r.genres for r in catalog.movie_genre_list(t).collect()}
    assert got == {1: "Action, Drama", 2: None}


def test_percent_is_a_wildcard_in_search_but_literal_in_admin_filter(spark):
    t = tables(spark, movies=[movie(1, title="100% Love"), movie(2, title="Plain"),
                              movie(3, title="Other", status="upcoming")])
    assert {r.id for r in catalog.movie_search(t, q="%", status="").collect()} == {1, 2, 3}
    assert {r.id for r in catalog.movie_multi_field_search(t, q="%").collect()} == {1}
    assert {r.id for r in catalog.movie_search(t, q=" pla_n ", status="now_showing").collect()} == {2}
    # A stray backslash is dropped instead of breaking the pattern.
    assert {r.id for r in catalog.movie_search(t, q="pl\\ain", status="").collect()} == {2}


def test_search_orders_by_release_date_then_id_descending(spark):
    t = tables(spark, movies=[movie(1, release_date=dt.date(2026, 1, 1)), movie(2, release_date=dt.date(2026, 5, 1)),
                              movie(3, release_date=dt.date(2026, 1, 1))])
    assert [r.id for r in catalog.movie_search(t, q="", status="").collect()] == [2, 3, 1]


def test_movie_defaults_and_reasons(spark):
    base = {"title": "T", "description": "D", "duration_minutes": 90, "release_date": "2027-02-01",
            "poster_url": "p.jpg"}
    reqs = [
        request(1, "POST", "admin/movies", base),
        request(2, "POST", "admin/movies", {**base, "status": ""}),
        request(3, "POST", "admin/movies", {**base, "language": "0", "age_rating": " ", "trailer_url": "0"}),
        request(4, "POST", "admin/movies", {**base, "duration_minutes": "0 min"}),
        request(5, "POST", "admin/movies", {**base, "release_date": "2027-02-30"}),
        request(6, "POST", "admin/movies", "{\"title\": "),
        request(7, "POST", "admin/movies", {**base, "duration_minutes": "131 min", "status": " archived "}),
    ]
    t = tables(spark, api_requests=reqs)
    got = {r.request_id: r for r in validation.validate_movies(t.api_requests).collect()}
    assert got[1].reason is None and got[1].status == "upcoming"
    assert got[2].reason == "invalid_status"
    assert (got[3].language, got[3].age_rating, got[3].trailer_url) == ("English", "PG-13", None)
    assert got[4].reason == "missing_required"
    assert got[5].reason == "invalid_date" and got[5].release_date is None
    assert got[6].reason == "missing_required" and got[6].title == ""
    assert got[7].reason is None and got[7].duration_minutes == 131 and got[7].status == "archived"


def test_booking_form_cleaning(spark):
    eleven = list(range(1, 12))
    reqs = [
        request(1, "POST", "bookings", book_body(5, [3, 3, 0])),
        request(2, "POST", "bookings", book_body(5, [0])),
        request(3, "POST", "bookings", book_body(5, eleven)),
        request(4, "POST", "bookings", book_body(5, [1], last4="12-34")),
        request(5, "POST", "bookings", book_body(5, [1], last4="123")),
        request(6, "POST", "bookings", book_body("7abc", ["2", 1.9, "x"])),
        request(7, "POST", "bookings", "42"),
        request(8, "POST", "bookings", {"showtime_id": 5, "seat_ids": "1,2"}),
        request(9, "POST", "bookings", book_body(0, [1])),
    ]
    t = tables(spark, api_requests=reqs)
    got = {r.request_id: r for r in validation.validate_booking_requests(t.api_requests).collect()}
    assert got[1].seat_ids == [3] and got[1].reason is None
    assert got[2].reason == "no_seats"
    assert got[3].reason == "too_many_seats"
    assert got[4].reason is None
    assert got[5].reason == "invalid_payment"
    assert got[6].showtime_id == 7 and got[6].seat_ids == [2, 1]
    assert got[7].reason == "invalid_showtime" and got[7].method == "visa"
    assert got[8].reason == "no_seats"
    assert got[9].reason == "invalid_showtime"


def test_image_paths_and_labels(spark):
    t = tables(spark, movies=[
        movie(1, poster_url="a.jpg", backdrop_url=""),
        movie(2, poster_url="uploads/a.jpg", backdrop_url="  "),
        movie(3, poster_url="HTTPS://x/a.jpg", language="", age_rating="0", status="archived"),
        movie(4, poster_url="  ", backdrop_url=None, status="upcoming"),
    ])
    got = {r.id: r for r in catalog.catalog_feed(t).collect()}
    assert got[1].poster == "/uploads/a.jpg" and got[1].backdrop == "/uploads/a.jpg"
    assert got[2].poster == "/uploads/a.jpg" and got[2].backdrop == "/uploads/ui/cinema-hero-placeholder.svg"
    assert got[3].poster == "HTTPS://x/a.jpg" and got[3].status_label == "Archived"
    assert got[3].language_label == "Language not specified" and got[3].age_label == "0"
    assert got[4].poster == "/uploads/ui/image-placeholder.svg" and got[4].status_label == "Coming soon"
    assert got[4].genre_label == "Cinema release"


def _cinema(spark, **extra):
    rows = {
        "users": [user(1, role_id=1), user(2), user(3)],
        "movies": [movie(1)],
        "screens": [screen(1, rows=2, per_row=5)],
        "seats": seats_for(1, rows=2, per_row=5),
        "showtimes": [show(1, start="21:00:00", date=dt.date(2027, 1, 12)),
                      show(2, start="10:00:00", date=dt.date(2027, 1, 10))],
    }
    rows.update(extra)
    return tables(spark, **rows)


def test_eligibility_reasons_in_order(spark):
    other = seats_for(2, 1, 3)
    reqs = [
        request(1, "POST", "bookings", book_body(1, [1001]), user_id=1),
        request(2, "POST", "bookings", book_body(1, [0]), user_id=None),
        request(3, "POST", "bookings", book_body(1, [1001, 2001]), user_id=2),
        request(4, "POST", "bookings", book_body(99, [1001]), user_id=2),
        request(5, "POST", "bookings", book_body(1, [-4]), user_id=2),
        request(6, "POST", "bookings", book_body(1, [1002]), user_id=2),
        request(7, "POST", "bookings", book_body(1, [1001], last4="1"), user_id=2),
    ]
    seats = seats_for(1, 2, 5)
    seats[1]["is_active"] = False
    t = _cinema(spark, api_requests=reqs, seats=seats + other, screens=[screen(1), screen(2, 1, 3)])
    got = {r.request_id: r for r in validation.booking_eligibility(t, t.api_requests).collect()}
    assert got[1].reason == "not_customer"
    assert got[2].reason == "not_customer"
    assert got[3].reason == "invalid_seats" and got[3].screen_id == 1
    assert got[4].reason == "showtime_unavailable" and got[4].screen_id is None
    assert got[5].reason == "invalid_seats"
    assert got[6].reason == "invalid_seats"
    assert got[7].reason == "invalid_payment"


def test_history_seat_labels_sort_numbers_as_numbers(spark):
    t = tables(
        spark, users=[user(2)], movies=[movie(1)], screens=[screen(1, 1, 12)], seats=seats_for(1, 1, 12),
        showtimes=[show(1)],
        bookings=[
            {"id": 1, "user_id": 2, "showtime_id": 1, "reference": "CV-1", "total_amount": d("2300.00"),
             "status": "confirmed", "created_at": TS, "cancelled_at": None},
            {"id": 2, "user_id": 2, "showtime_id": 1, "reference": "CV-2", "total_amount": d("1150.00"),
             "status": "cancelled", "created_at": TS, "cancelled_at": TS},
        ],
        booking_items=[{"id": 11, "booking_id": 1, "showtime_id": 1, "seat_id": 1010, "unit_price": d("1300")},
                       {"id": 12, "booking_id": 1, "showtime_id": 1, "seat_id": 1002, "unit_price": d("1300")}],
    )
    got = {r.booking_id: r for r in customers.booking_history(t).collect()}
    assert got[1].seats == "A2, A10"
    assert got[2].seats is None and got[2].payment_method is None
    keys = spark.createDataFrame([(1, 2), (1, 3)], "booking_id bigint, user_id bigint")
    ticket = {(r.booking_id, r.user_id): r.found for r in customers.booking_ticket(t, keys).collect()}
    assert ticket == {(1, 2): True, (1, 3): False}


def test_occupancy_rounding(spark):
    cases = [(0, 80), (1, 8), (23, 40), (0, 0)]
    df = spark.createDataFrame(cases, "b long, t int")
    from marquee.functions.money import occupancy_pct

    assert [r.p for r in df.select(occupancy_pct("b", "t").alias("p")).collect()] == [0, 13, 57, 0]


def test_dashboard_revenue_is_zero_when_nothing_booked_today(spark):
    t = tables(spark, users=[user(2)], bookings=[
        {"id": 1, "user_id": 2, "showtime_id": 1, "reference": "r", "total_amount": d("1350.00"),
         "status": "confirmed", "created_at": TS - dt.timedelta(days=1), "cancelled_at": None}])
    row = reports.dashboard_summary(t).first()
    assert row.today_revenue == Decimal("0.00") and row.bookings == 1 and row.users == 1


def test_customer_spend_counts_cancelled_but_spends_confirmed(spark):
    t = tables(spark, users=[user(1, role_id=1), user(2)], bookings=[
        {"id": 1, "user_id": 2, "showtime_id": 1, "reference": "a", "total_amount": d("1350.00"),
         "status": "confirmed", "created_at": TS, "cancelled_at": None},
        {"id": 2, "user_id": 2, "showtime_id": 1, "reference": "b", "total_amount": d("2550.00"),
         "status": "cancelled", "created_at": TS, "cancelled_at": TS},
        {"id": 3, "user_id": 1, "showtime_id": 1, "reference": "c", "total_amount": d("10.00"),
         "status": "confirmed", "created_at": TS, "cancelled_at": None}])
    rows = reports.customer_spend(t).collect()
    assert [(r.user_id, r.booking_count, r.total_spent) for r in rows] == [(2, 2, Decimal("1350.00"))]


def test_charge_rounds_once_and_quote_rounds_per_seat(spark):
    seats = seats_for(1, 3, 5)
    t = tables(
        spark, users=[user(2)], movies=[movie(1)], screens=[screen(1, 3, 5)], seats=seats,
        showtimes=[show(1, price="1200.00"), show(2, price="1000.05")],
        bookings=[{"id": 1, "user_id": 2, "showtime_id": 1, "reference": "a", "total_amount": d("2910.00"),
                   "status": "confirmed", "created_at": TS, "cancelled_at": None},
                  {"id": 2, "user_id": 2, "showtime_id": 2, "reference": "b", "total_amount": d("2750.13"),
                   "status": "confirmed", "created_at": TS, "cancelled_at": None}],
        booking_items=[{"id": 1, "booking_id": 1, "showtime_id": 1, "seat_id": 1001, "unit_price": d("1200")},
                       {"id": 2, "booking_id": 1, "showtime_id": 1, "seat_id": 1031, "unit_price": d("1560")},
                       {"id": 3, "booking_id": 2, "showtime_id": 2, "seat_id": 1031, "unit_price": d("1300.07")},
                       {"id": 4, "booking_id": 2, "showtime_id": 2, "seat_id": 1032, "unit_price": d("1300.07")}],
    )
    got = {r.booking_id: r for r in pricing.booking_totals(t).collect()}
    assert got[1].charged == Decimal("2910.00") and got[1].matches
    assert got[2].charged == Decimal("2750.13") and got[2].matches
    baskets = spark.createDataFrame([(7, 2, [1032, 1031]), (8, 2, [9999])],
                                    "request_id bigint, showtime_id bigint, seat_ids array<bigint>")
    q = {r.request_id: r for r in pricing.checkout_quote(t, baskets).collect()}
    assert (q[7].seat_count, q[7].labels, q[7].total) == (2, "B1, B2", Decimal("2750.14"))
    assert (q[8].seat_count, q[8].labels, q[8].fee, q[8].total) == (0, None, Decimal("0.00"), Decimal("0.00"))


def test_featured_falls_back_when_pin_is_not_showing(spark):
    t = tables(spark, movies=[movie(1, status="archived"), movie(2, release_date=dt.date(2026, 3, 1)),
                              movie(3, release_date=dt.date(2026, 3, 1))],
               app_settings=[{"setting_key": "featured_movie_id", "setting_value": "1", "updated_at": TS}])
    rows = catalog.featured_movie(t).collect()
    assert [(r.id, r.is_pinned, r.next_label) for r in rows] == [(3, False, "SHOWTIMES AVAILABLE")]


def test_update_clears_pin_when_featured_movie_leaves_now_showing(spark):
    body = {"title": "T", "description": "D", "duration_minutes": 90, "release_date": "2027-02-01",
            "poster_url": "p.jpg"}
    reqs = [request(1, "PATCH", "admin/movies/4", {**body, "status": "archived"}),
            request(2, "PUT", "admin/movies/4", {**body, "status": "now_showing"}),
            request(3, "PUT", "admin/movies/77", {**body, "status": "now_showing"})]
    t = tables(spark, movies=[movie(4)], api_requests=reqs, app_settings=[
        {"setting_key": "featured_movie_id", "setting_value": "4", "updated_at": TS},
        {"setting_key": "site_name", "setting_value": "x", "updated_at": TS}])
    res = changes.update_movies(t)
    assert {r.request_id: r.reason for r in res.outcomes.collect()} == {1: None, 2: None, 3: "not_found"}
    assert [r.setting_key for r in res.tables["app_settings"].collect()] == ["site_name"]
    assert res.tables["movies"].first().status == "now_showing"


def test_delete_refuses_movies_with_any_booking(spark):
    reqs = [request(1, "DELETE", "admin/movies/1"), request(2, "DELETE", "admin/movies/2"),
            request(3, "DELETE", "admin/movies/2"), request(4, "DELETE", "admin/movies/9")]
    t = tables(spark, movies=[movie(1), movie(2)], showtimes=[show(1, movie_id=1), show(2, movie_id=2)],
               bookings=[{"id": 1, "user_id": 2, "showtime_id": 1, "reference": "a", "total_amount": d("1"),
                          "status": "cancelled", "created_at": TS, "cancelled_at": TS}],
               feedback=[{"id": 5, "user_id": 2, "movie_id": 2, "rating": 4, "comment": "c", "status": "pending",
                          "created_at": TS}],
               app_settings=[{"setting_key": "featured_movie_id", "setting_value": "2", "updated_at": TS}],
               api_requests=reqs)
    res = changes.delete_movies(t)
    got = {r.request_id: r.reason for r in res.outcomes.collect()}
    assert got == {1: "has_bookings", 2: None, 3: "not_found", 4: "not_found"}
    assert [r.id for r in res.tables["movies"].collect()] == [1]
    assert [r.id for r in res.tables["showtimes"].collect()] == [1]
    assert res.tables["feedback"].count() == 0 and res.tables["app_settings"].count() == 0


def test_screen_layouts(spark):
    reqs = [request(1, "POST", "admin/screens", {"name": "Hall A"}),
            request(2, "POST", "admin/screens", {"name": "Hall B", "row_count": 1, "seats_per_row": 5,
                                                 "screen_type": ""}),
            request(3, "POST", "admin/screens", {"name": "Hall C", "row_count": 27, "seats_per_row": 10}),
            request(4, "POST", "admin/screens", {"name": " hall a "}),
            request(5, "POST", "admin/screens", {"name": "  "})]
    t = tables(spark, api_requests=reqs)
    res = changes.import_screens(t)
    got = {r.request_id: (r.reason, r.total_seats) for r in res.outcomes.collect()}
    assert got == {1: (None, 80), 2: (None, 5), 3: ("invalid_layout", None), 4: ("duplicate_name", None),
                   5: ("missing_name", None)}
    seats = res.tables["generated_seats"].collect()
    premium_rows = {r.row_label for r in seats if r.request_id == 1 and r.seat_type == "premium"}
    assert premium_rows == {"G", "H"}
    assert {r.seat_type for r in seats if r.request_id == 2} == {"premium"}
    screens = {r.name: r.screen_type for r in res.tables["screens"].collect()}
    assert screens == {"Hall A": "Standard", "Hall B": ""}
    ids = [r.id for r in res.tables["seats"].collect()]
    assert len(ids) == len(set(ids)) == 85


def test_schedule_slot_clashes(spark):
    body = {"movie_id": 1, "screen_id": 1, "show_date": "2027-02-01", "base_price": "1200"}
    reqs = [request(1, "POST", "admin/showtimes", {**body, "start_time": "08:00"}),
            request(2, "POST", "admin/showtimes", {**body, "start_time": "12:00", "movie_id": "1x"}),
            request(3, "POST", "admin/showtimes", {**body, "start_time": "08:00"}),
            request(4, "POST", "admin/showtimes", {**body, "start_time": "08:00:30"}),
            request(5, "POST", "admin/showtimes", {**body, "start_time": "09:00"}),
            request(6, "POST", "admin/showtimes", {**body, "start_time": "16:00", "show_date": "2027-02-31"}),
            request(7, "POST", "admin/showtimes", {**body, "start_time": "16:00", "base_price": 0}),
            request(8, "POST", "admin/showtimes", {**body, "start_time": "16:00", "screen_id": 5})]
    t = tables(spark, movies=[movie(1)], screens=[screen(1)], api_requests=reqs)
    got = {r.request_id: (r.reason, r.start_time) for r in changes.schedule_showtimes(t).outcomes.collect()}
    assert got == {1: (None, "08:00:00"), 2: (None, "12:00:00"), 3: ("slot_conflict", None),
                   4: (None, "08:00:30"), 5: ("invalid_slot", None), 6: ("invalid_date", None),
                   7: ("missing_required", None), 8: ("unknown_reference", None)}


def test_admission_is_one_at_a_time_per_show(tmp_path, spark):
    reqs = [request(1, "POST", "bookings", book_body(1, [1001, 1002]), user_id=2),
            request(2, "POST", "bookings", book_body(1, [1002, 1003]), user_id=3),
            request(3, "POST", "bookings", book_body(1, [1003, 1004]), user_id=2),
            request(4, "POST", "bookings", book_body(1, [1005], method=" AMEX "), user_id=3)]
    t = _cinema(spark, api_requests=reqs)
    res = bk.process_booking_requests(t, str(tmp_path / "rounds"))
    got = {r.request_id: (r.accepted, r.reason) for r in res.outcomes.collect()}
    assert got == {1: (True, None), 2: (False, "seat_taken"), 3: (True, None), 4: (True, None)}
    pays = {r.booking_id: r.method for r in res.tables["payments"].collect()}
    assert set(pays.values()) == {"visa"}
    totals = {r.request_id: r.total_amount for r in res.outcomes.collect() if r.accepted}
    assert totals[1] == Decimal("2750.00")


def test_cancellation_cutoff_and_repeat(spark):
    start = dt.datetime(2027, 1, 12, 21, 0, 0)
    two_hours = dt.timedelta(hours=2)
    reqs = [request(1, "PATCH", "bookings/1/cancel", "{}", user_id=2, ts=start - two_hours),
            request(2, "PATCH", "bookings/1/cancel", "", user_id=2, ts=start - two_hours - dt.timedelta(seconds=1)),
            request(3, "PATCH", "bookings/1/cancel", "{}", user_id=2, ts=start - dt.timedelta(hours=5)),
            request(4, "PATCH", "bookings/1/cancel", "{}", user_id=3, ts=start - dt.timedelta(hours=9)),
            request(5, "PATCH", "bookings/1/cancel", "{}", user_id=1, ts=start - dt.timedelta(hours=9))]
    t = _cinema(spark, api_requests=reqs, bookings=[
        {"id": 1, "user_id": 2, "showtime_id": 1, "reference": "a", "total_amount": d("1150.00"),
         "status": "confirmed", "created_at": TS, "cancelled_at": None}],
        booking_items=[{"id": 1, "booking_id": 1, "showtime_id": 1, "seat_id": 1001, "unit_price": d("1000")}],
        payments=[{"booking_id": 1, "amount": d("1150.00"), "method": "visa", "status": "paid",
                   "transaction_reference": "PAY-1", "paid_at": TS}])
    res = bk.cancel_bookings(t)
    got = {r.request_id: r.reason for r in res.outcomes.collect()}
    # Request 1 comes last in time order: the booking was already cancelled by then.
    assert got == {4: "not_cancellable", 5: "not_customer", 3: None, 2: "not_cancellable", 1: "not_cancellable"}
    b = res.tables["bookings"].first()
    assert b.status == "cancelled" and b.cancelled_at == start - dt.timedelta(hours=5)
    assert res.tables["booking_items"].count() == 0
    assert res.tables["payments"].first().status == "refunded"


def test_cancellation_exactly_two_hours_before_is_too_late(spark):
    start = dt.datetime(2027, 1, 12, 21, 0, 0)
    reqs = [request(1, "PATCH", "bookings/1/cancel", "{}", user_id=2, ts=start - dt.timedelta(hours=2)),
            request(2, "PATCH", "bookings/2/cancel", "{}", user_id=2,
                    ts=start - dt.timedelta(hours=2, seconds=1))]
    booking = {"user_id": 2, "showtime_id": 1, "reference": "a", "total_amount": d("1150.00"),
               "status": "confirmed", "created_at": TS, "cancelled_at": None}
    t = _cinema(spark, api_requests=reqs, bookings=[{**booking, "id": 1}, {**booking, "id": 2}])
    got = {r.request_id: r.reason for r in bk.cancel_bookings(t).outcomes.collect()}
    assert got == {1: "too_late", 2: None}


def test_customer_import_normalises_and_refuses_duplicates(spark):
    # Names, emails and the password below are made up for the test.
    reqs = [request(1, "POST", "auth/register", {"first_name": " Ann ", "last_name": "Lee",
                                                 "email": " Ann@X.com ", "phone": "0", "password": "made-up"}),
            request(2, "POST", "auth/register", {"first_name": "B", "last_name": "C", "email": "ann@x.com"}),
            request(3, "POST", "auth/register", {"first_name": "B", "last_name": "C", "email": "U2@example.com"}),
            request(4, "POST", "auth/register", {"first_name": "B", "last_name": "", "email": "z@x.com"})]
    t = tables(spark, users=[user(2)], api_requests=reqs)
    res = changes.import_customers(t)
    got = {r.request_id: (r.reason, r.email, r.phone) for r in res.outcomes.collect()}
    assert got == {1: (None, "ann@x.com", None), 2: ("duplicate_email", None, None),
                   3: ("duplicate_email", None, None), 4: ("missing_required", None, None)}
    new = [r for r in res.tables["users"].collect() if r.email == "ann@x.com"][0]
    assert (new.first_name, new.role_id, new.is_active) == ("Ann", 2, True)
    assert "password" not in res.tables["users"].columns


def test_profile_keeps_zero_phone_and_last_edit_wins(spark):
    reqs = [request(1, "PATCH", "profile", {"first_name": "A", "last_name": "B", "phone": "0"}, user_id=2),
            request(2, "PATCH", "profile", {"first_name": "C", "last_name": "D", "phone": " "}, user_id=3),
            request(3, "PATCH", "profile", {"first_name": "E", "last_name": "F", "phone": "5"}, user_id=3),
            request(4, "PATCH", "profile", {"first_name": "X"}, user_id=3),
            request(5, "PATCH", "profile", {"first_name": "X", "last_name": "Y"}, user_id=1)]
    t = tables(spark, users=[user(1, role_id=1), user(2), user(3)], api_requests=reqs)
    res = changes.update_profiles(t)
    got = {r.request_id: r.reason for r in res.outcomes.collect()}
    assert got == {1: None, 2: None, 3: None, 4: "missing_required", 5: "not_customer"}
    users = {r.id: (r.first_name, r.phone) for r in res.tables["users"].collect()}
    assert users[2] == ("A", "0") and users[3] == ("E", "5") and users[1] == ("F1", None)


def test_resubmitted_review_keeps_id_and_returns_to_pending(spark):
    later = TS + dt.timedelta(hours=3)
    reqs = [request(1, "POST", "feedback", {"movie_id": 1, "rating": "4", "comment": "  again  "}, user_id=2,
                    ts=later),
            request(2, "POST", "feedback", {"movie_id": 1, "rating": 6, "comment": "x"}, user_id=3),
            request(3, "POST", "feedback", {"movie_id": 1, "rating": 5, "comment": "first"}, user_id=3),
            request(4, "POST", "feedback", {"movie_id": 1, "rating": 2, "comment": "second"}, user_id=3,
                    ts=later),
            request(5, "POST", "feedback", {"movie_id": 1, "rating": 2, "comment": " "}, user_id=3),
            request(6, "POST", "feedback", {"movie_id": 8, "rating": 2, "comment": "c"}, user_id=3)]
    t = tables(spark, users=[user(2), user(3)], movies=[movie(1)], api_requests=reqs, feedback=[
        {"id": 10, "user_id": 2, "movie_id": 1, "rating": 5, "comment": "old", "status": "approved",
         "created_at": TS - dt.timedelta(days=1)}])
    res = changes.upsert_reviews(t)
    got = {r.request_id: (r.reason, r.feedback_id, r.is_new) for r in res.outcomes.collect()}
    assert got[1] == (None, 10, False)
    assert got[2][0] == "invalid_rating" and got[5][0] == "empty_comment" and got[6][0] == "unknown_reference"
    assert got[3] == (None, 13, True) and got[4] == (None, 13, False)
    fb = {r.id: r for r in res.tables["feedback"].collect()}
    assert (fb[10].status, fb[10].comment, fb[10].created_at) == ("pending", "again", later)
    assert (fb[13].rating, fb[13].comment) == (2, "second")


def test_moderation_compares_status_exactly(spark):
    reqs = [request(1, "PATCH", "admin/feedback/10/status", {"status": "Approved"}),
            request(2, "PATCH", "admin/feedback/10/status", {"status": "rejected"}),
            request(3, "PATCH", "admin/feedback/10/status", {"status": "approved"}),
            request(4, "PATCH", "admin/feedback/11/status", {"status": "approved"}),
            request(5, "PATCH", "admin/feedback/10/status", "")]
    t = tables(spark, api_requests=reqs, feedback=[
        {"id": 10, "user_id": 2, "movie_id": 1, "rating": 5, "comment": "c", "status": "approved",
         "created_at": TS}])
    res = changes.moderate_reviews(t)
    got = {r.request_id: r.reason for r in res.outcomes.collect()}
    assert got == {1: "invalid_status", 2: None, 3: None, 4: "not_found", 5: "invalid_status"}
    assert res.tables["feedback"].first().status == "approved"


def test_featured_requests_last_accepted_wins(spark):
    reqs = [request(1, "PATCH", "admin/featured-movie", {"movie_id": "2"}),
            request(2, "PATCH", "admin/featured-movie", {"movie_id": 3}),
            request(3, "PATCH", "admin/featured-movie", {"movie_id": 2.7}),
            request(4, "PATCH", "admin/featured-movie", {})]
    t = tables(spark, movies=[movie(2), movie(3, status="upcoming")], api_requests=reqs)
    res = changes.set_featured_movie(t)
    got = {r.request_id: (r.movie_id, r.reason) for r in res.outcomes.collect()}
    assert got == {1: (2, None), 2: (3, "not_now_showing"), 3: (2, None), 4: (0, "not_now_showing")}
    row = res.tables["app_settings"].first()
    assert (row.setting_key, row.setting_value) == ("featured_movie_id", "2")


def test_read_requests_classifies_and_collapses_retries(spark):
    rows = [request(1, "POST", "bookings", book_body(1, [1])), request(1, "POST", "bookings", book_body(1, [1])),
            request(2, "PATCH", "bookings/55/cancel", ""), request(3, "GET", "movies", None),
            request(4, "PUT", "admin/movies/7", "null"), request(5, "DELETE", "admin/movies/8", None)]
    t = tables(spark, api_requests=rows)
    got = {r.request_id: (r.kind, r.target_id, r.body_ok) for r in rq.read_requests(t.api_requests).collect()}
    assert got == {1: ("book", None, True), 2: ("cancel", 55, False), 3: ("unknown", None, False),
                   4: ("movie_update", 7, False), 5: ("movie_delete", 8, False)}


def test_rating_display_rounds_half_up(spark):
    fb = [{"id": i, "user_id": i, "movie_id": 1, "rating": r, "comment": "c", "status": "approved",
           "created_at": TS} for i, r in enumerate([4, 4, 5, 4], start=1)]
    t = tables(spark, movies=[movie(1), movie(2)], feedback=fb)
    got = {r.movie_id: (r.approved_reviews, r.average_rating, r.display)
           for r in catalog.movie_rating_summary(t).collect()}
    assert got == {1: (4, 4.25, "4.3"), 2: (0, None, "New")}


def test_seat_rows_and_demand(spark):
    t = _cinema(spark, booking_items=[{"id": 1, "booking_id": 1, "showtime_id": 1, "seat_id": 1002,
                                       "unit_price": d("1000")}])
    from marquee.operators import seating

    rows = {(r.showtime_id, r.row_label): r for r in seating.seat_rows(t).collect()}
    a = rows[(1, "A")]
    assert [s.seat_number for s in a.seats] == [1, 2, 3, 4, 5] and a.free_count == 4
    baskets = spark.createDataFrame(
        [(1, 2, 1, [1001, 1002]), (2, 3, 1, [1001]), (3, None, 1, [1003])],
        "request_id bigint, user_id bigint, showtime_id bigint, seat_ids array<bigint>")
    got = seating.show_demand(t, baskets).first()
    assert (got.requests, got.requesters, got.seats_requested, got.distinct_seats, got.free_seats) == (3, 2, 4, 3, 9)
    assert abs(got.pressure - 3 / 9) < 1e-12


def test_seat_rows_by_show_and_lookup_by_id(spark):
    from marquee.operators import seating

    t = _cinema(spark)
    rows = {r.showtime_id: r.rows for r in seating.seat_rows_by_show(t).collect()}
    assert sorted(rows[1]) == ["A", "B"] and [s.seat_number for s in rows[1]["B"]] == [1, 2, 3, 4, 5]
    ids = spark.createDataFrame([(2,), (2,), (9,)], "user_id bigint")
    got = [(r.user_id, r.role) for r in customers.user_lookup_by_id(t, ids).collect()]
    assert got == [(2, "user")]
    assert "password_hash" not in customers.user_lookup_by_id(t, ids).columns


def test_moderation_interleaves_with_resubmissions(spark):
    later = TS + dt.timedelta(hours=1)
    reqs = [request(1, "PATCH", "admin/feedback/10/status", {"status": "approved"}, ts=TS),
            request(2, "POST", "feedback", {"movie_id": 1, "rating": 3, "comment": "again"}, user_id=2, ts=later),
            request(3, "PATCH", "admin/feedback/11/status", {"status": "rejected"}, ts=TS),
            request(4, "PATCH", "admin/feedback/11/status", {"status": "rejected"}, ts=later),
            request(5, "POST", "feedback", {"movie_id": 1, "rating": 4, "comment": "new"}, user_id=3,
                    ts=TS + dt.timedelta(minutes=5)),
            request(6, "PATCH", "admin/feedback/15/status", {"status": "approved"}, ts=later)]
    t = tables(spark, users=[user(2), user(3)], movies=[movie(1)], api_requests=reqs, feedback=[
        {"id": 10, "user_id": 2, "movie_id": 1, "rating": 5, "comment": "old", "status": "pending",
         "created_at": TS - dt.timedelta(days=1)},
        {"id": 11, "user_id": 3, "movie_id": 1, "rating": 1, "comment": "x", "status": "pending",
         "created_at": TS - dt.timedelta(days=1)}])
    sub, mod, fb = changes.reviews_with_moderation(t)
    assert {r.request_id: r.reason for r in mod.collect()} == {1: None, 3: None, 4: None, 6: "not_found"}
    rows = {r.id: r for r in fb.collect()}
    # Approved first, then resubmitted: back to pending with the new text.
    assert (rows[10].status, rows[10].comment) == ("pending", "again")
    # Resubmitted at 10:05, rejected again at 11:00.
    assert (rows[11].status, rows[11].comment, rows[11].rating) == ("rejected", "new", 4)
    assert len(rows) == 2 and {r.feedback_id for r in sub.collect() if r.accepted} == {10, 11}


def test_catalogue_requests_interleave_in_order(spark):
    body = {"title": "T", "description": "D", "duration_minutes": 90, "release_date": "2027-02-01",
            "poster_url": "p.jpg"}
    at = [TS + dt.timedelta(minutes=m) for m in range(10)]
    reqs = [request(1, "PUT", "admin/movies/4", {**body, "status": "archived"}, ts=at[1]),
            request(2, "PATCH", "admin/featured-movie", {"movie_id": 4}, ts=at[2]),
            request(3, "PUT", "admin/movies/4", {**body, "status": "now_showing"}, ts=at[3]),
            request(4, "PATCH", "admin/featured-movie", {"movie_id": 4}, ts=at[4]),
            request(5, "DELETE", "admin/movies/5", None, ts=at[5]),
            request(6, "PUT", "admin/movies/5", {**body, "status": "now_showing"}, ts=at[6]),
            request(7, "PATCH", "admin/featured-movie", {"movie_id": 5}, ts=at[7])]
    t = tables(spark, movies=[movie(4), movie(5)], api_requests=reqs, app_settings=[
        {"setting_key": "featured_movie_id", "setting_value": "5", "updated_at": TS}])
    outcomes, new = changes.catalogue_timeline(t)
    got = {r.request_id: r.reason for o in outcomes.values() for r in o.collect()}
    assert got == {1: None, 2: "not_now_showing", 3: None, 4: None, 5: None, 6: "not_found",
                   7: "not_now_showing"}
    settings = new["app_settings"].collect()
    assert [(r.setting_key, r.setting_value, r.updated_at) for r in settings] == [
        ("featured_movie_id", "4", at[4])]
    assert [r.id for r in new["movies"].collect()] == [4]


def test_pin_is_removed_when_its_movie_leaves_now_showing_later(spark):
    body = {"title": "T", "description": "D", "duration_minutes": 90, "release_date": "2027-02-01",
            "poster_url": "p.jpg"}
    reqs = [request(1, "PATCH", "admin/featured-movie", {"movie_id": 4}),
            request(2, "PUT", "admin/movies/4", {**body, "status": "upcoming"}),
            request(3, "PUT", "admin/movies/4", {**body, "status": "now_showing"})]
    t = tables(spark, movies=[movie(4), movie(6)], api_requests=reqs, app_settings=[
        {"setting_key": "featured_movie_id", "setting_value": "6", "updated_at": TS},
        {"setting_key": "site_name", "setting_value": "x", "updated_at": TS}])
    outcomes, new = changes.catalogue_timeline(t)
    assert all(r.accepted for o in outcomes.values() for r in o.collect())
    assert [r.setting_key for r in new["app_settings"].collect()] == ["site_name"]
    deleting = tables(spark, movies=[movie(6)], api_requests=[request(1, "DELETE", "admin/movies/6")],
                      app_settings=[{"setting_key": "featured_movie_id", "setting_value": "6", "updated_at": TS}])
    assert changes.catalogue_timeline(deleting)[1]["app_settings"].count() == 0


def test_seats_are_not_shuffled_to_find_the_sold_ones(spark, capsys):
    from marquee.operators import seating

    t = tables(spark, screens=[screen(1)], seats=seats_for(1), movies=[movie(1)], showtimes=[show(2), show(1)],
               booking_items=[{"id": 1, "booking_id": 1, "showtime_id": 1, "seat_id": 1003, "unit_price": d(1)}])
    for sold in (seating.seat_map(t), seating.seat_rows(t), seating.group_seating(t)):
        sold.explain()
        plan = capsys.readouterr().out
        assert "hashpartitioning(showtime_id" in plan and "Window" not in plan
        assert not re.search(r"hashpartitioning\([^)]*(seat_id|seat_number)", plan)
    listed = [(r.showtime_id, r.row_label, r.seat_number, r.is_booked) for r in seating.seat_map_sorted(t).collect()]
    assert listed == sorted(listed) and len(listed) == 20 and [r for r in listed if r[3]] == [(1, "A", 3, True)]


def test_seats_with_the_same_number_count_once_in_a_block(spark):
    from marquee.operators import seating

    twice = [{**seat, "id": seat["id"] + 500} for seat in seats_for(1, rows=1, per_row=5) if seat["seat_number"] in (2, 5)]
    sold = [{"id": 1, "booking_id": 1, "showtime_id": 1, "seat_id": 1004, "unit_price": d(1)}]
    t = tables(spark, screens=[screen(1)], seats=seats_for(1, rows=1, per_row=5) + twice, movies=[movie(1)],
               showtimes=[show(1)], booking_items=sold)
    assert [tuple(r) for r in seating.group_seating(t).collect()] == [(1, 4, 1, 3, "A", 1)]


def test_demand_reads_the_request_log_once(spark, capsys, tmp_path):
    from marquee.operators import seating

    log = [request(i, "POST", "bookings", book_body(show_id, seats), user_id=who) for i, (show_id, seats, who) in enumerate(
        [(1, [1001, 1002], 5), (1, [1002, 1003], 5), (1, [1004], None), (2, [1001], 6), (9, [1001], 6)])]
    t = tables(spark, seats=seats_for(1), showtimes=[show(1), show(2)], api_requests=log + log[:1], booking_items=[
        {"id": i, "booking_id": 1, "showtime_id": 1, "seat_id": seat, "unit_price": d(1)} for i, seat in enumerate([1001, 1001, 7])])
    t.api_requests.write.parquet(f"{tmp_path}/log")
    t = t.replace(api_requests=spark.read.parquet(f"{tmp_path}/log"))
    demand = seating.show_demand(t, validation.clean_booking_requests(rq.book_requests(t.api_requests)))
    assert {tuple(r) for r in demand.collect()} == {(1, 3, 1, 5, 4, 9, 4 / 9), (2, 1, 1, 1, 1, 10, 0.1)}
    demand.explain("simple")
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1


def test_the_log_is_sorted_only_after_the_shuffle(spark, capsys):
    log = tables(spark, api_requests=[request(1, "POST", "bookings"), request(1, "POST", "bookings")]).api_requests
    once = rq.distinct_log(log)
    assert once.count() == 1
    once.explain()
    assert capsys.readouterr().out.count("Sort [") == 1

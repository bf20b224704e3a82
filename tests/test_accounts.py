"""People with several accounts and closed accounts; names, emails and passwords are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from marquee.operators.accounts import erase_closed_accounts, repeat_sign_ups
from marquee.sources.tables import Tables, table_schema

AT = dt.datetime(2027, 1, 10, 10)


def tables(spark, users, requests, feedback=()):
    """users: (id, role, first, last, email, active); requests: (id, user, route, body)."""
    return Tables.of(spark, {
        "users": spark.createDataFrame([(i, role, first, last, email, "077", active, AT + dt.timedelta(i))
                                        for i, role, first, last, email, active in users], table_schema("users")),
        "api_requests": spark.createDataFrame([(i, AT, user, "POST", route, body) for i, user, route, body in requests],
                                              table_schema("api_requests")),
        "feedback": spark.createDataFrame([(i, user, 1, 5, text, "approved", AT) for i, user, text in feedback],
                                          table_schema("feedback"))})


def sign_up(first, last, email):
    return f'{{"first_name":"{first}","last_name":"{last}","email":"{email}","password":"made-up"}}'


def test_sign_ups_near_stored_names(spark):
    users = [(1, 2, "Renée ", "Kavelo", "a@x", True), (2, 2, "renee", "kavelo", "b@x", False), (3, 2, "Renee", "Kavelo", "c@x", True),
             (4, 1, "Renee", "Kavelo", "d@x", True), (5, 2, "Renee", "Kaveloos", "e@x", True), (6, 2, "B", "", "f@x", True)]
    names = [("renee", "kavelo"), ("Renée ", "\\t Kavelo"), ("Rene", "Kavelo"), ("Renee", "Kavelox"), ("Ronee", "Kavelo"),
             ("Nobody", "Else"), ("", "Kavelo"), ("b", "c")]
    requests = [(10 + i, None, "auth/register", sign_up(*name, f"new{i}@x")) for i, name in enumerate(names)]
    requests += [requests[0], (30, None, "auth/register", sign_up("renee", "kavelo", "a@x"))]
    found = {r[0]: r[1:] for r in repeat_sign_ups(tables(spark, users, requests)).collect()}
    assert found == {10: (3, True, 3), 11: (3, True, 1), 12: (3, False, 3), 13: (2, False, 3), 14: (2, False, 3)}


def test_closed_accounts_leave_no_personal_data(spark):
    users = [(1, 2, "Ann", "Gone", "ann@x", False), (2, 2, "Bob", "Here", "bob@x", True), (3, 1, "Eve", "Admin", "eve@x", False),
             (4, 2, "Cy", "Quiet", "", False)]
    requests = [(1, 1, "feedback", '{"comment":"by Ann"}'), (1, 1, "feedback", '{"comment":"by Ann"}'), (2, 1, "profile", None),
                (3, None, "auth/register", sign_up("Ann", "Gone", " ANN@x ")), (4, None, "auth/register", '{"email":"ann@x"'),
                (5, 2, "auth/register", sign_up("Bob", "Here", "bob@x")), (6, 1, "auth/register", "cut"),
                (7, None, "auth/register", sign_up("No", "Mail", " ")), (8, 3, "profile", '{"first_name":"Eve"}')]
    t = tables(spark, users, requests, [(1, 1, "great"), (2, 1, ""), (3, 2, "fine")])
    result = erase_closed_accounts(t)
    assert {tuple(r) for r in result.outcomes.collect()} == {(1, 1, 4), (4, 0, 0)}
    after = {name: df.collect() for name, df in result.tables.items()}
    assert sorted((r.request_id, r.body is None) for r in after["api_requests"]) == [
        (1, True), (1, True), (2, True), (3, True), (4, True), (5, False), (6, True), (7, False), (8, False)]
    assert {(r.id, r.first_name, r.email, r.phone) for r in after["users"]} == {
        (1, "", "closed-1@invalid", None), (2, "Bob", "bob@x", "077"), (3, "Eve", "eve@x", "077"), (4, "", "closed-4@invalid", None)}
    assert sorted((r.id, r.comment) for r in after["feedback"]) == [(1, ""), (2, ""), (3, "fine")]
    again = erase_closed_accounts(t.replace(**result.tables))
    assert {tuple(r) for r in again.outcomes.collect()} == {(1, 0, 0), (4, 0, 0)}
    assert all(sorted(map(str, df.collect())) == sorted(map(str, after[name])) for name, df in again.tables.items())


def test_requests_without_an_email_do_not_meet_in_one_task(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        t = tables(spark, [(1, 2, "Ann", "Gone", "ann@x", False)], [(i, None, "feedback", "{}") for i in range(200)])
        log = erase_closed_accounts(t).tables["api_requests"]
        rows = [n for _, n in log.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(rows) == 200 and max(rows) < 100

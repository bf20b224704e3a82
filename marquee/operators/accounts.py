"""Accounts that may belong to one person, and the erasure of closed ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee import config
from marquee.functions.text import is_blank
from marquee.operators.changes import ChangeResult, import_customers
from marquee.operators.customers import normalised_email
from marquee.sources import requests as rq
from marquee.sources.tables import Tables


def full_name() -> Column:
    """First and last name in lower case, with single spaces; accents and punctuation count."""
    name = F.lower(F.concat("first_name", F.lit(" "), "last_name"))
    return F.trim(F.regexp_replace(name, r"[ \t\r\n]+", " "))


def near_keys(name: Column) -> Column:
    """Hashes of a name and of the name without each of its characters.

    Two names of which one becomes the other by inserting, deleting or replacing one character share one.
    """
    def without(at: Column) -> Column:
        return F.xxhash64(F.concat(F.substring(name, F.lit(1), at - 1), F.substring(name, at + 1, F.length(name))))

    shorter = F.when(F.length(name) > 0, F.transform(F.sequence(F.lit(1), F.length(name)), without))
    return F.array_distinct(F.concat(F.array(F.xxhash64(name)), F.coalesce(shorter, F.array().cast("array<bigint>"))))


def repeat_sign_ups(t: Tables) -> DataFrame:
    """Accepted sign-ups under the name of a stored customer, or nearly that name.

    Only different names are compared, and only those that share a key; accounts of the same name are counted
    beforehand. `user_id` is the likeliest account: equal names first, then the latest.
    """
    accepted = import_customers(t).outcomes.where("accepted").select("request_id")
    sign_ups = rq.register_requests(t.api_requests).join(accepted, "request_id").select("request_id", full_name().alias("name"))
    customers = t.users.where(F.col("role_id") == config.ROLE_CUSTOMER).groupBy(full_name().alias("other")).agg(
        F.count("*").alias("n"), F.max(F.struct("created_at", "id")).alias("latest"))
    names = sign_ups.select("name").distinct().withColumn("key", F.explode(near_keys(F.col("name"))))
    keyed = customers.select("other", F.explode(near_keys(F.col("other"))).alias("key"))
    pairs = names.join(keyed, "key").where(F.levenshtein("name", "other", 1) >= 0).select("name", "other").distinct()
    same = F.col("name") == F.col("other")
    found = pairs.join(customers, "other").groupBy("name").agg(
        F.sum("n").alias("near_customers"), F.max(same).alias("same_name"),
        F.max(F.struct(same.alias("same"), "latest")).alias("best"))
    return sign_ups.join(found, "name").select(
        "request_id", "near_customers", "same_name", F.col("best.latest.id").alias("user_id"))


def _key_or_own(key: Column) -> Column:
    """The key as text, or for a request without one a text that no key equals.

    Most requests name no email. If their key stayed null, one task of the join would get them all.
    """
    return F.coalesce(key.cast("string"), F.concat(F.lit(" request "), F.col("request_id").cast("string")))


def erase_closed_accounts(t: Tables) -> ChangeResult:
    """New versions of users, feedback and api_requests without the personal data of closed customer accounts.

    Requests lose their body if the account sent them, or if they are sign-ups with its email. A sign-up body that
    can't be read could be anyone's and goes too. All rows stay, and a second run finds nothing to change.
    """
    closed = (F.col("role_id") == config.ROLE_CUSTOMER) & ~F.col("is_active")
    no_email = F.concat(F.lit("closed-"), F.col("id").cast("string"), F.lit("@invalid"))
    blank = {"first_name": F.lit(""), "last_name": F.lit(""), "phone": F.lit(None).cast("string"), "email": no_email}
    users = t.users.select(*[F.when(closed, blank[c]).otherwise(F.col(c)).alias(c) if c in blank else F.col(c)
                             for c in t.users.columns])
    accounts = t.users.where(closed).select(F.col("id").alias("user_id"), F.array(
        normalised_email("email"), no_email).alias("emails"))
    owners = accounts.select("user_id", F.lit(True).alias("closed"))

    reviews = t.feedback.where("not comment <=> ''").groupBy("user_id").agg(F.count("*").alias("reviews"))
    feedback = t.feedback.join(owners, "user_id", "left").withColumn(
        "comment", F.when(F.col("closed"), F.lit("")).otherwise(F.col("comment")))

    sign_up = F.col("kind") == "register"
    email = normalised_email(F.from_json(F.when(sign_up & F.col("body_ok"), F.col("body")), "email string")["email"])
    log = rq.classify(t.api_requests).withColumn("sign_up_email", F.when(~is_blank(email), email))
    emails = accounts.select(F.col("user_id").alias("owner"), F.explode("emails").alias("sign_up_email")).where(
        ~is_blank("sign_up_email")).distinct()
    # Counted per sender and email first, so that busy accounts are few rows when they meet the closed ones.
    cleared = log.where("body is not null")
    sent = cleared.groupBy("user_id").agg(F.count("*").alias("n"))
    named = cleared.where("sign_up_email is not null").groupBy("sign_up_email", "user_id").agg(
        F.count("*").alias("n")).join(emails, "sign_up_email").where("not owner <=> user_id").select(
        F.col("owner").alias("user_id"), "n")
    requests = sent.unionByName(named).groupBy("user_id").agg(F.sum("n").alias("requests"))

    senders = owners.select(F.col("user_id").cast("string").alias("sender"), "closed")
    known = emails.select(F.col("sign_up_email").alias("named")).distinct().withColumn("known", F.lit(True))
    log = log.withColumn("sender", _key_or_own(F.col("user_id"))).withColumn("named", _key_or_own(F.col("sign_up_email")))
    log = log.join(senders, "sender", "left").join(known, "named", "left")
    gone = F.coalesce("closed", "known", F.lit(False)) | (sign_up & ~F.col("body_ok"))
    log = log.withColumn("body", F.when(~gone, F.col("body")))

    outcomes = accounts.join(reviews, "user_id", "left").join(requests, "user_id", "left").select(
        "user_id", F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews_cleared"),
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests_cleared"))
    return ChangeResult(outcomes, {"users": users, "feedback": feedback.select(t.feedback.columns),
                                   "api_requests": log.select(t.api_requests.columns)})

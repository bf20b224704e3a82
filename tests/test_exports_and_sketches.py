"""JSON round trips, partitioned writes, approximate answers and the moderation model."""

import json
import math
import os
from decimal import Decimal

from pyspark.sql import functions as F

from marquee.operators import moderation_model
from marquee.sources.tables import Tables
from tests.builders import d, show, tables


def _plain(v):
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def test_write_tables_partitions_every_row_once(spark, sf0001_dir, tmp_path, monkeypatch):
    from marquee.plans import jobs

    monkeypatch.setattr(jobs, "new_run_dir", lambda spark, job: str(tmp_path))
    report = jobs.write_tables(spark, sf0001_dir)
    t = Tables.load(spark, sf0001_dir)
    sums = {r.table_name: r.n for r in report.groupBy("table_name").agg(F.sum("row_count").alias("n")).collect()}
    assert sums == {"bookings": t.bookings.count(), "payments": t.payments.count(),
                    "booking_items": t.booking_items.count()}
    dates = list(tmp_path.glob("*.parquet/part_date=*"))
    assert len(dates) == report.count() and all(len(list(date.glob("*.parquet"))) == 1 for date in dates)


def test_moderation_model_separates_rejected_reviews(tables001):
    scored = moderation_model.review_moderation_model(tables001)
    auc = moderation_model.holdout_auc(scored, tables001.feedback)
    assert auc >= 0.75, auc
    rows = scored.collect()
    assert all(0.0 <= r.reject_score <= 1.0 for r in rows)
    pending = tables001.feedback.filter("status = 'pending'").count()
    assert sum(1 for r in rows if not r.in_holdout) == pending
    again = {r.feedback_id: r.reject_score for r in moderation_model.review_moderation_model(tables001).collect()}
    assert all(abs(again[r.feedback_id] - r.reject_score) < 1e-9 for r in rows)


def test_export_folders_are_new(spark, sf0001_dir):
    from marquee.plans import jobs

    a = jobs.export_json(spark, sf0001_dir)
    b = jobs.export_json(spark, sf0001_dir)
    pa = a.inputFiles()[0]
    pb = b.inputFiles()[0]
    assert os.path.dirname(pa) != os.path.dirname(pb)


def test_moderation_scores_ignore_case_and_surrounding_blanks(tables001):
    def scores(comment) -> dict:
        changed = tables001.replace(feedback=tables001.feedback.withColumn("comment", comment))
        return {r.feedback_id: r.reject_score for r in moderation_model.review_moderation_model(changed).collect()}

    plain, changed = scores(F.col("comment")), scores(F.concat(F.lit(" \t"), F.upper("comment"), F.lit("\n ")))
    assert plain.keys() == changed.keys()
    assert sum(abs(plain[k] - changed[k]) > 1e-6 for k in plain) <= len(plain) // 100

"""Change jobs that save their decisions first: the table versions written beside them follow from these."""

from marquee.plans import jobs
from marquee.sources.tables import Tables


def test_saved_cancellations_are_in_all_tables(spark, sf0001_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "new_run_dir", lambda spark, job: str(tmp_path))
    outcomes = jobs.cancel_bookings(spark, sf0001_dir)
    assert outcomes.columns == ["request_id", "booking_id", "accepted", "reason"]
    done = {r.booking_id for r in outcomes.where("accepted").collect()}
    before = Tables.load(spark, sf0001_dir)
    bookings, items, payments = (spark.read.parquet(str(tmp_path / f"{name}.parquet"))
                                 for name in ("bookings", "booking_items", "payments"))
    stored = {r.id for r in before.bookings.where("status = 'cancelled'").collect()}
    assert done and {r.id for r in bookings.where("status = 'cancelled'").collect()} == stored | done
    assert {r.booking_id for r in payments.where("status = 'refunded'").collect()} >= done
    assert items.count() == sum(r.booking_id not in done for r in before.booking_items.collect())


def test_saved_deletions_are_in_all_tables(spark, sf0001_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "new_run_dir", lambda spark, job: str(tmp_path))
    done = {r.movie_id for r in jobs.delete_movies(spark, sf0001_dir).where("accepted").collect()}
    before = Tables.load(spark, sf0001_dir)
    for name, column in [("movies", "id"), ("showtimes", "movie_id"), ("feedback", "movie_id")]:
        kept = [r[0] for r in spark.read.parquet(str(tmp_path / f"{name}.parquet")).select(column).collect()]
        want = [r[0] for r in getattr(before, name).select(column).collect() if r[0] not in done]
        assert sorted(kept) == sorted(want)

"""Jobs and the command line with other parameters than the usual ones."""

import datetime as dt

from marquee.__main__ import main
from marquee.plans import jobs


def test_jobs_take_parameters(spark, sf0001_dir):
    movies = spark.read.parquet(f"{sf0001_dir}/movies.parquet").collect()
    wanted = next(m for m in movies if m.status == "upcoming" and "%" not in m.title and "_" not in m.title)
    found = jobs.movie_search(spark, sf0001_dir, q=wanted.title.upper(), status="upcoming").collect()
    assert {m.id for m in found} == {m.id for m in movies if wanted.title.lower() in m.title.lower() and m.status == "upcoming"}
    later = jobs.upcoming_showtimes(spark, sf0001_dir, as_of=dt.datetime(2027, 1, 20)).select("show_date").distinct().collect()
    assert later and min(r.show_date for r in later) >= dt.date(2027, 1, 20)


def test_command_line_passes_parameters_on(spark, sf0001_dir, tmp_path):
    main(["dashboard_summary", sf0001_dir, "--set", "day=2026-12-24", "--output", str(tmp_path / "out")])
    written = spark.read.parquet(str(tmp_path / "out")).collect()
    assert written == jobs.dashboard_summary(spark, sf0001_dir, day=dt.date(2026, 12, 24)).collect()
    assert written != jobs.dashboard_summary(spark, sf0001_dir).collect()

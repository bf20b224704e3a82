"""Run one job from the command line.

    python -m marquee JOB TABLES_DIR [--set NAME=VALUE ...] [--output DIR] [--show N] [--master URL]

JOB is any job of `marquee.plans.jobs` or `marquee.streaming.jobs` (for
example `showtime_occupancy`, `process_booking_requests`, `booking_stream`).
--set gives a job another search text, status, day or moment than the usual,
as in `--set q=harbour --set status=upcoming` or `--set as_of=2027-01-12T18:00`.
With --output the result is written as Parquet to a folder that must not
exist yet; otherwise the first N rows are printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from marquee.plans import jobs
from marquee.session import build_session
from marquee.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if not name.startswith("_") and fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def parameter(text: str) -> tuple[str, str | dt.date]:
    """NAME=VALUE as a name and a typed value."""
    name, _, value = text.partition("=")
    kinds = {"as_of": dt.datetime.fromisoformat, "day": dt.date.fromisoformat}
    return name, kinds.get(name, str)(value)


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m marquee", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir")
    parser.add_argument("--set", action="append", default=[], type=parameter, metavar="NAME=VALUE")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = known[args.job](spark, args.tables_dir, **dict(args.set))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()

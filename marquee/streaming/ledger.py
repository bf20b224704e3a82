"""Live seat ledger: decide interleaved booking and cancellation requests.

Requests are decided one at a time in request_id (arrival) order, each
against the state every earlier decision left: a booking is admitted when
none of its seats is held, a cancellation frees its booking's seats for
later requests, and no decision is ever revised.

No request is worked on one by one, though. A cancellation needs an existing
booking of the caller and enough time before the show, but never a free seat. So
each booking's first valid cancellation is known before any seat is dealt out,
also for bookings that are still to be decided. Seat admission then runs in
rounds over the queue of every seat, in which a cancelled booking holds its
seats only until its cancellation (see `marquee.operators.bookings`).

State lives in files under a ledger folder, as deltas of each batch: `holds`
(seats taken, and bookings that gave theirs back) by show date, and `bookings`
(created or cancelled) by blocks of ids. A batch reads only the dates and blocks
that it touches. Deltas of MERGED batches are merged into one piece, as many
such pieces into a larger one, and so on, so that the pieces to read stay few.
A batch writes only its own folders, and re-running it after a failure writes
the same again; the state before batch N is the stored tables plus all deltas
of earlier batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import config
from marquee.functions.money import show_start
from marquee.operators.bookings import admit_seats, cancelled_tables, post_bookings, posted_tables
from marquee.operators.validation import clean_booking_requests, customer_ids, eligibility, first_reason
from marquee.session import new_run_dir
from marquee.sources import requests as rq
from marquee.sources.sinks import read_batches
from marquee.sources.tables import Tables

ID_BLOCK_BITS = 20  # bookings are stored in partitions of 2^20 consecutive ids
MERGED = 8          # pieces of deltas that are merged into one

OUTCOME_SCHEMA = "request_id bigint, kind string, accepted boolean, reason string, booking_id bigint"
HOLDS = "showtime_id bigint, booking_id bigint, seat_id bigint, show_date date"  # without a seat: all given back
BOOKINGS = "booking_id bigint, showtime_id bigint, user_id bigint, live boolean, seq bigint, id_block bigint"
_STATE = {"holds": (HOLDS, "show_date"), "bookings": (BOOKINGS, "id_block")}


class Ledger:
    """Seat holds and booking states, stored as deltas under `root`.

    Requests of a batch are decided in request_id order, or with `by_time` in
    (ts, request_id) order, which suits a whole log applied as one batch.
    """

    def __init__(self, t: Tables, root: str, booking_base: int, by_time: bool = False):
        self.order = F.struct(*(["ts", "request_id"] if by_time else ["request_id"]))
        self.t = t
        self.root = root
        self.spark: SparkSession = t.spark
        self.booking_base = booking_base

    def _committed(self, path: str) -> bool:
        """True when a write to `path` finished: its _SUCCESS marker exists (any Hadoop file system)."""
        jvm = self.spark.sparkContext._jvm
        marker = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
        fs = marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(marker))

    # ------------------------------------------------------------ state

    def _piece(self, kind: str, level: int, start: int) -> str:
        """Where the deltas of MERGED ** level batches from `start` on are stored."""
        return os.path.join(self.root, kind, f"level={level}", f"from={start}")

    def _write_state(self, df: DataFrame, kind: str, path: str) -> None:
        df.write.mode("overwrite").partitionBy(_STATE[kind][1]).parquet(path)

    def _read_state(self, kind: str, paths: list[str]) -> DataFrame:
        found = self.spark.createDataFrame([], _STATE[kind][0])
        for path in filter(self._committed, paths):
            found = found.unionByName(self.spark.read.schema(_STATE[kind][0]).parquet(path))
        return found

    def _state(self, kind: str, before: int) -> DataFrame:
        """The stored tables and all deltas of batches before this one, in as few pieces as there are."""
        seed = os.path.join(self.root, f"seed_{kind}")
        if not self._committed(seed):
            self._write_state(self._stored(kind), kind, seed)
        paths, start, level = [seed], 0, 0
        while MERGED ** (level + 1) <= before:
            level += 1
        for size in range(level, -1, -1):
            while start + MERGED ** size <= before:
                paths.append(self._piece(kind, size, start))
                start += MERGED ** size
        return self._read_state(kind, paths)

    def _stored(self, kind: str) -> DataFrame:
        if kind == "bookings":
            return self.t.bookings.select(
                F.col("id").alias("booking_id"), "showtime_id", "user_id",
                (F.col("status") == "confirmed").alias("live"), F.lit(-1).cast("bigint").alias("seq"),
                F.shiftright("id", ID_BLOCK_BITS).alias("id_block"))
        dates = self.t.showtimes.select(F.col("id").alias("showtime_id"), "show_date").dropDuplicates(["showtime_id"])
        return self.t.booking_items.select("showtime_id", "booking_id", "seat_id").join(dates, "showtime_id", "left")

    def merge_deltas(self, batch_id: int) -> None:
        """Merge the pieces that are complete with this batch; call it for every batch, empty ones too."""
        level = 1
        while (batch_id + 1) % MERGED ** level == 0:
            part = MERGED ** (level - 1)
            start = batch_id + 1 - MERGED * part
            for kind in _STATE:
                pieces = [self._piece(kind, level - 1, start + i * part) for i in range(MERGED)]
                merged = self._read_state(kind, pieces)
                self._write_state(merged.repartition(_STATE[kind][1]), kind, self._piece(kind, level, start))
            level += 1

    def booking_states(self, before: int, ids: DataFrame) -> DataFrame:
        """booking_id, showtime_id, owner, live for the bookings in `ids` (a booking_id column).

        Only the id blocks that they fall in are read; the list of blocks that
        reaches the driver is bounded by the id range, not by rows.
        """
        blocks = [r.b for r in ids.select(F.shiftright("booking_id", ID_BLOCK_BITS).alias("b")).distinct().collect()
                  if r.b is not None]
        named = self._state("bookings", before).where(F.col("id_block").isin(blocks)).join(ids, "booking_id", "left_semi")
        latest = named.groupBy("booking_id").agg(F.max_by(F.struct("showtime_id", "user_id", "live"), "seq").alias("s"))
        return latest.select("booking_id", "s.showtime_id", F.col("s.user_id").alias("owner"), "s.live")

    def live_holds(self, shows: DataFrame, before: int) -> DataFrame:
        """showtime_id, booking_id, seat_id held for the given shows (showtime_id, show_date).

        Only the dates of these shows are read; a batch books a limited range of
        calendar days, so the list of dates fetched to the driver is short.
        """
        dates = [r.show_date for r in shows.select("show_date").distinct().collect() if r.show_date is not None]
        rows = self._state("holds", before).where(F.col("show_date").isin(dates)).join(
            shows.select("showtime_id"), "showtime_id", "left_semi")
        given_back = rows.where("seat_id is null").select("booking_id")
        held = rows.where("seat_id is not null").select("showtime_id", "booking_id", "seat_id")
        return held.join(given_back, "booking_id", "left_anti")

    # ------------------------------------------------------------ deciding

    def apply(self, requests: DataFrame, batch_id: int, baskets: DataFrame | None = None) -> DataFrame:
        """Decide one batch of distinct book and cancel log rows; write its deltas; return outcomes.

        `baskets` are the batch's booking requests where they are cleaned and saved already; then only the
        cancellations are taken from `requests`.
        """
        t, work = self.t, new_run_dir(self.spark, "ledger-batch")
        shows = t.showtimes.select(F.col("id").alias("showtime_id"), "show_date", show_start().alias("starts_at"))

        # Everything about bookings but their seats.
        if baskets is None:  # several joins need them, and reading their bodies is what costs most
            baskets = self._save(_baskets(requests), os.path.join(work, "baskets"))
        book = eligibility(t, baskets).select(
            "request_id", "ts", self.order.alias("at"), "user_id", "showtime_id", "seat_ids", "reason",
            (F.lit(self.booking_base) + F.col("request_id")).alias("booking_id"))
        book = self._save(book, os.path.join(work, "book"))
        asked = book.where("reason is null")

        # Everything about cancellations but whether a booking asked for in this batch is admitted.
        cancel = requests.where("kind = 'cancel'").select(
            "request_id", "ts", self.order.alias("at"), "user_id", F.col("target_id").alias("booking_id"))
        known = self.booking_states(batch_id, cancel.select("booking_id")).withColumn(
            "made", F.lit(None).cast(book.schema["at"].dataType))
        new = asked.select("booking_id", "showtime_id", F.col("user_id").alias("owner"),
                           F.lit(None).cast("boolean").alias("live"), F.col("at").alias("made"))
        named = cancel.join(customer_ids(t).withColumn("customer", F.lit(True)), "user_id", "left").join(
            known.unionByName(new), "booking_id", "left").join(shows, "showtime_id", "left")
        owned = (F.col("owner") == F.col("user_id")) & (F.col("made").isNull() | (F.col("made") < F.col("at")))
        in_time = F.col("starts_at") > F.col("ts") + F.expr(f"INTERVAL {config.CANCEL_CUTOFF_HOURS} HOURS")
        cancel = self._save(named.select(
            "request_id", "at", "booking_id", "showtime_id", "show_date", "owner", "live",
            first_reason((F.col("customer").isNull(), "not_customer"),
                         (~F.coalesce(owned & F.coalesce("live", F.lit(True)), F.lit(False)), "not_cancellable"),
                         ).alias("reason"), F.coalesce(in_time, F.lit(False)).alias("in_time")),
            os.path.join(work, "cancel"))
        given_back = cancel.where("reason is null and in_time").groupBy("booking_id").agg(F.min("at").alias("free_at"))
        given_back = self._save(given_back, os.path.join(work, "given-back"))

        touched = asked.select("showtime_id").distinct().join(shows.drop("starts_at"), "showtime_id")
        sold = self.live_holds(touched, batch_id).join(given_back, "booking_id", "left")
        decided = admit_seats(asked.join(given_back, "booking_id", "left"), sold, os.path.join(work, "seats"), self.order)
        book = self._save(book.join(decided.select("request_id", "accepted"), "request_id", "left").join(
            given_back, "booking_id", "left"), os.path.join(work, "decided"))
        admitted = book.where("accepted")

        made = admitted.select("booking_id", F.lit(True).alias("admitted"))
        live = F.coalesce("live", "admitted", F.lit(False))
        cancel = cancel.join(given_back, "booking_id", "left").join(made, "booking_id", "left").withColumn(
            "reason", F.coalesce("reason", first_reason(
                (~live | F.coalesce(F.col("free_at") < F.col("at"), F.lit(False)), "not_cancellable"),
                (~F.col("in_time"), "too_late"))))
        cancel = self._save(cancel, os.path.join(work, "cancelled"))
        outcomes = book.select(
            "request_id", F.lit("book").alias("kind"), F.coalesce("accepted", F.lit(False)).alias("accepted"),
            F.coalesce("reason", F.when(~F.col("accepted"), F.lit("seat_taken"))).alias("reason"),
            F.when(F.col("accepted"), F.col("booking_id")).alias("booking_id")
        ).unionByName(cancel.select(
            "request_id", F.lit("cancel").alias("kind"), F.col("reason").isNull().alias("accepted"), "reason", "booking_id"))
        self._overwrite(outcomes, "outcomes", batch_id)
        self._write_deltas(admitted.join(shows, "showtime_id"), cancel.where("reason is null"), batch_id)
        return self.spark.read.parquet(self._path("outcomes", batch_id))

    def _write_deltas(self, admitted: DataFrame, cancelled: DataFrame, batch_id: int) -> None:
        """What the batch changed: a booking that was made and cancelled in it is cancelled and holds nothing."""
        kept = admitted.where("free_at is null").select(
            "showtime_id", "booking_id", F.explode("seat_ids").alias("seat_id"), "show_date")
        before = cancelled.where("live")  # bookings of earlier batches
        freed = before.select("showtime_id", "booking_id", F.lit(None).cast("bigint").alias("seat_id"), "show_date")
        self._write_state(kept.unionByName(freed), "holds", self._piece("holds", 0, batch_id))
        changed = admitted.select("booking_id", "showtime_id", "user_id", F.col("free_at").isNull().alias("live")).unionByName(
            before.select("booking_id", "showtime_id", F.col("owner").alias("user_id"), F.lit(False).alias("live")))
        self._write_state(changed.withColumn("seq", F.lit(batch_id).cast("bigint")).withColumn(
            "id_block", F.shiftright("booking_id", ID_BLOCK_BITS)), "bookings", self._piece("bookings", 0, batch_id))
        shows = before.select("showtime_id", "show_date").distinct()
        released = self.live_holds(shows, batch_id).join(before.select("booking_id"), "booking_id", "left_semi")
        seats = kept.select("showtime_id", F.lit(1).alias("n")).unionAll(released.select("showtime_id", F.lit(-1)))
        self._overwrite(seats.groupBy("showtime_id").agg(F.sum("n").alias("delta")), "occupancy", batch_id)
        self.merge_deltas(batch_id)

    def _path(self, kind: str, batch_id: int | None = None) -> str:
        base = os.path.join(self.root, kind)
        return base if batch_id is None else os.path.join(base, f"batch={batch_id}")

    def _overwrite(self, df: DataFrame, kind: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self._path(kind, batch_id))

    def _save(self, df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    # ------------------------------------------------------------ results

    def occupancy_deltas(self) -> DataFrame:
        """showtime_id, delta: net seats taken by admitted bookings minus seats released."""
        return read_batches(self.spark, "showtime_id bigint, delta bigint, batch int", self._path("occupancy")).drop("batch")

    def outcomes(self) -> DataFrame:
        return read_batches(self.spark, OUTCOME_SCHEMA + ", batch int", self._path("outcomes")).drop("batch")

    def final_tables(self, log: DataFrame, baskets: DataFrame | None = None) -> dict[str, DataFrame]:
        """Stored tables with every admitted booking posted and every accepted cancellation applied.

        `log` and `baskets` are those of all batches, as `apply` takes them.
        """
        accepted = self.outcomes().where("accepted").select("request_id", "kind", "booking_id")
        admitted = (_baskets(log) if baskets is None else baskets).join(
            accepted.where("kind = 'book'").select("request_id"), "request_id", "left_semi")
        work = new_run_dir(self.spark, "ledger-tables")
        posted = self._save(post_bookings(self.t, admitted), os.path.join(work, "posted"))
        done = log.select("request_id", F.col("ts").alias("cancel_ts")).join(
            accepted.where("kind = 'cancel'"), "request_id").select("booking_id", "cancel_ts")
        done = self._save(done, os.path.join(work, "done"))  # all three tables need it
        return cancelled_tables(posted_tables(self.t, posted), done)


def _baskets(log: DataFrame) -> DataFrame:
    """The cleaned booking requests among classified log rows."""
    return clean_booking_requests(rq.book_fields(rq.with_body(log.where("kind = 'book'"), "book")))


def booking_log(api_requests: DataFrame) -> DataFrame:
    """Distinct book and cancel rows of the request log, classified."""
    return rq.classify(rq.distinct_log(api_requests)).filter(F.col("kind").isin("book", "cancel"))

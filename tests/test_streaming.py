"""Streaming jobs over several micro-batches and a restart equal their batch results."""

from __future__ import annotations

import collections
import datetime as dt
import random
import shutil
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import normalize
from slotwise.operators import bookings, lookups, sessions
from slotwise.plans.context import BookingData
from slotwise.streaming import jobs
from slotwise.streaming.intake import IntakeStream


def split_by_arrival(source: str, parts: int) -> list[Path]:
    """Cut a table into ``parts`` files in arrival order, in a fresh folder."""
    table = pq.read_table(source).sort_by("ingested_at")
    folder = Path(tempfile.mkdtemp(prefix="run-"))
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


def rows_of(df, columns):
    return collections.Counter(tuple(normalize(r[c]) for c in columns) for r in df.select(*columns).collect())


def run_in_two_goes(spark, job, root, table, parts=4):
    """Run ``job`` on the first half of the input, then restart it after the rest arrived."""
    files = split_by_arrival(f"{root}/{table}.parquet", parts)
    feed = Path(tempfile.mkdtemp(prefix="run-"))
    work = tempfile.mkdtemp(prefix="run-")
    for f in files[: parts // 2]:
        shutil.copy(f, feed / f.name)
    job(spark, root, source=str(feed), work=work, max_files_per_trigger=1)
    for f in files[parts // 2:]:
        shutil.copy(f, feed / f.name)
    return job(spark, root, source=str(feed), work=work, max_files_per_trigger=1)


@pytest.fixture(scope="module")
def small(sf0001, spark):
    return BookingData(spark, sf0001)


def test_intake_equals_batch(spark, small):
    streamed = run_in_two_goes(spark, jobs.intake_booking_requests, small.root, "booking_requests")
    columns = streamed.columns
    assert rows_of(streamed, columns) == rows_of(small.outcomes, columns)


def test_contacts_equal_batch(spark, small):
    streamed = run_in_two_goes(spark, jobs.upsert_contacts, small.root, "booking_requests")
    expected = bookings.latest_contacts(small.outcomes, small.requests, small.validated)
    columns = streamed.columns
    assert rows_of(streamed, columns) == rows_of(expected, columns)


def test_session_replay_equals_batch(spark, small):
    streamed = run_in_two_goes(spark, jobs.replay_sessions, small.root, "session_events")
    columns = streamed.columns
    assert rows_of(streamed, columns) == rows_of(small.session_states, columns)


def test_lookup_replay_equals_batch(spark, small):
    streamed = run_in_two_goes(spark, jobs.replay_availability_log, small.root, "availability_requests")
    expected = lookups.displayed_slots(small.lookups, small.t.businesses)
    columns = streamed.columns
    assert rows_of(streamed, columns) == rows_of(expected, columns)


def window_counts(events, id_col, time_col, width, count_name):
    distinct = events.dropDuplicates([id_col])
    return distinct.groupBy("business_id", F.window(time_col, width).alias("w")).agg(
        F.count(F.lit(1)).alias(count_name), F.countDistinct("session_id").alias("n_sessions")
    ).select("business_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             count_name, "n_sessions")


def test_hourly_submissions_equal_batch(spark, sf001):
    data = BookingData(spark, sf001)
    streamed = run_in_two_goes(spark, jobs.submissions_per_hour_stream, sf001, "booking_requests")
    expected = window_counts(data.t.booking_requests, "request_id", "submitted_at", "1 hour", "n_requests")
    assert rows_of(streamed, expected.columns) == rows_of(expected, expected.columns)


def test_active_sessions_equal_batch(spark, sf001):
    data = BookingData(spark, sf001)
    streamed = run_in_two_goes(spark, jobs.active_sessions_stream, sf001, "session_events")
    expected = window_counts(data.t.session_events, "event_id", "ts", "15 minutes", "n_events")
    assert rows_of(streamed, expected.columns) == rows_of(expected, expected.columns)


def run_newest_first(spark, job, root, table):
    """Run ``job`` on files that arrive newest first, one in each micro-batch, with a restart half way."""
    files = split_by_arrival(f"{root}/{table}.parquet", 4)[::-1]
    feed, work = Path(tempfile.mkdtemp(prefix="run-")), tempfile.mkdtemp(prefix="run-")
    for half in (files[:2], files[2:]):
        for f in half:
            shutil.copyfile(f, feed / f.name)
            result = job(spark, root, source=str(feed), work=work)
    return result


def test_no_row_is_too_late(spark, small):
    """A backlog fed newest first gives the same tables as the batch form."""
    hourly = window_counts(small.t.booking_requests, "request_id", "submitted_at", "1 hour", "n_requests")
    active = window_counts(small.t.session_events, "event_id", "ts", "15 minutes", "n_events")
    for job, table, expected in (
        (jobs.submissions_per_hour_stream, "booking_requests", hourly),
        (jobs.active_sessions_stream, "session_events", active),
        (jobs.replay_sessions, "session_events", small.session_states),
    ):
        streamed = run_newest_first(spark, job, small.root, table)
        assert rows_of(streamed, expected.columns) == rows_of(expected, expected.columns)


def test_session_state_ignores_arrival_order(spark, small):
    shuffled = small.t.session_events.orderBy(F.rand(7)).repartition(5)
    state = sessions.session_state(sessions.distinct_events(shuffled), small.catalog, small.t.businesses)
    columns = small.session_states.columns
    assert rows_of(state, columns) == rows_of(small.session_states, columns)


def test_intake_side_tables(spark, small):
    """The quarantine holds the invalid requests; the bookings change log ends with exactly the admitted."""
    files = split_by_arrival(f"{small.root}/booking_requests.parquet", 3)
    feed = Path(tempfile.mkdtemp(prefix="run-"))
    for f in files:
        shutil.copy(f, feed / f.name)
    work = tempfile.mkdtemp(prefix="run-")
    intake = IntakeStream(spark, small.root, str(feed), work, max_files_per_trigger=1)
    intake.start(spark)
    quarantined = spark.read.parquet(intake.quarantine).select("request_id").distinct()
    invalid = small.validated.where("NOT is_valid").select("request_id")
    assert sorted(r[0] for r in quarantined.collect()) == sorted(r[0] for r in invalid.collect())
    log = spark.read.parquet(intake.bookings_log)
    latest = log.groupBy("booking_id").agg(F.max_by("status", "updated_at").alias("status"))
    confirmed = {r.booking_id for r in latest.where("status = 'confirmed'").collect()}
    admitted = {r.request_id for r in small.outcomes.where("status = 'admitted'").collect()}
    assert confirmed == admitted
    assert log.where("booking_date IS NULL OR service_id IS NULL OR created_at IS NULL").count() == 0


def test_small_batch_reads_only_its_dates(spark, small, monkeypatch):
    """A late request makes the stream read the dates its session booked, and its day is admitted anew."""
    seen = []
    logged = IntakeStream.logged

    def watched(self, session, dates, before):
        rows = logged(self, session, dates, before)
        seen.append((dates, rows._jdf.queryExecution().executedPlan().toString()))
        return rows

    monkeypatch.setattr(IntakeStream, "logged", watched)
    feed, work = Path(tempfile.mkdtemp(prefix="run-")), tempfile.mkdtemp(prefix="run-")
    table = pq.read_table(f"{small.root}/booking_requests.parquet")
    late = small.outcomes.where("status = 'admitted'").orderBy("request_id").first().request_id
    is_late = [i == late for i in table.column("request_id").to_pylist()]
    pq.write_table(table.filter([not x for x in is_late]), feed / "first.parquet")
    jobs.intake_booking_requests(spark, small.root, source=str(feed), work=work)
    pq.write_table(table.filter(is_late), feed / "second.parquet")
    streamed = jobs.intake_booking_requests(spark, small.root, source=str(feed), work=work)
    session = small.requests.where(f"request_id = {late}").first().session_id
    own = {r[0] for r in small.requests.where(f"session_id = {session} AND booking_date IS NOT NULL").select("booking_date").collect()}
    dates, plan = seen[-1]
    assert set(dates) == own and len(own) < 5
    assert "PartitionFilters" in plan and "booking_date" in plan.split("PartitionFilters", 1)[1].split("PushedFilters")[0]
    assert rows_of(streamed, streamed.columns) == rows_of(small.outcomes, streamed.columns)


@pytest.mark.parametrize("seed", [1, 2])
def test_answers_are_held_until_known_to_be_current(spark, small, seed):
    """In any arrival order, no answer appears while a request up to the next one is missing, and none is withdrawn."""
    table = pq.read_table(f"{small.root}/availability_requests.parquet")
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    feed, work = Path(tempfile.mkdtemp(prefix="run-")), tempfile.mkdtemp(prefix="run-")
    expected = lookups.displayed_slots(small.lookups, small.t.businesses)
    final, never = rows_of(expected, expected.columns), dt.datetime(1970, 1, 1)
    known, published = set(), collections.Counter()
    for part in range(3):
        rows = table.take(order[part::3])
        pq.write_table(rows, feed / f"{part}.parquet")
        known |= set(zip(rows.column("session_id").to_pylist(), rows.column("request_seq").to_pylist()))
        shown = jobs.replay_availability_log(spark, small.root, source=str(feed), work=work, complete_to=never)
        for row in shown.select("session_id", "request_seq").collect():
            assert all((row.session_id, seq) in known for seq in range(1, row.request_seq + 2))
        now = rows_of(shown, expected.columns)
        assert not published - now and not now - final
        published = now
    assert 0 < published.total() < final.total()
    ended = jobs.replay_availability_log(spark, small.root, source=str(feed), work=work)
    assert rows_of(ended, expected.columns) == final

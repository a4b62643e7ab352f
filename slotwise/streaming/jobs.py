"""Streaming jobs over the request and interaction logs.

Each job reads its log with a declared schema as a file stream, runs until
the available input is processed (``availableNow``), and returns the current
result table. Running the same job again on the same checkpoint picks up only
input that arrived since, so it can be scheduled repeatedly or run
continuously with another trigger.

Two patterns are used:

* Counts and session states (:func:`submissions_per_hour_stream`,
  :func:`active_sessions_stream`, :func:`replay_sessions`) are sums of parts:
  each micro-batch drops the ids it has seen before and writes partial results
  of the rest, which merge into the same table in any order. No row is too late.
* Jobs whose rows can change each other's result (:func:`replay_availability_log`,
  :func:`intake_booking_requests`, :func:`upsert_contacts`) keep the requests of
  each session or client in the streaming state and decide those of the touched
  ones anew, so their final tables equal the batch results whatever the arrival
  order. What they write is versioned by micro-batch; the latest version counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.functions.calendar import instant
from slotwise.operators import lookups, sessions
from slotwise.operators.catalog import build_catalog
from slotwise.session import prepare, run_dir
from slotwise.sources import read_stream, read_table
from slotwise.sources.tables import table_path
from slotwise.streaming.intake import IntakeStream
from slotwise.streaming.versioned import BATCH_COL, keep_unseen, newest_versions, read_batches, write_batch


@dataclass
class StreamRun:
    """Where a streaming job reads from and keeps its state."""

    source: str
    work: str
    max_files_per_trigger: int | None = None

    @property
    def checkpoint(self) -> str:
        return f"{self.work}/checkpoint"


def _run(spark: SparkSession, root: str, table: str, name: str, source: str | None,
         work: str | None, max_files_per_trigger: int | None) -> StreamRun:
    prepare(spark)
    return StreamRun(
        source=source or table_path(root, table),
        work=work or run_dir(spark, name),
        max_files_per_trigger=max_files_per_trigger,
    )


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------
# windowed counts

WINDOW_PARTIAL = T.StructType([
    T.StructField("business_id", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("n", T.LongType()),
])


def window_counts(rows: DataFrame, time_col: str, width: str) -> DataFrame:
    """Per business, window of ``time_col`` and session: number of rows."""
    return (
        rows.groupBy("business_id", F.window(time_col, width).alias("w"), "session_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            "business_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "session_id",
            "n",
        )
    )


def _window_table(spark: SparkSession, out: str, count_name: str) -> DataFrame:
    rows = read_batches(spark, out, WINDOW_PARTIAL)
    if rows is None:
        return spark.createDataFrame([], "business_id bigint, window_start timestamp, window_end timestamp, "
                                         f"{count_name} bigint, n_sessions bigint")
    sessions_in_window = rows.groupBy("business_id", "window_start", "window_end", "session_id").agg(F.sum("n").alias("n"))
    return sessions_in_window.groupBy("business_id", "window_start", "window_end").agg(
        F.sum("n").cast("bigint").alias(count_name),
        F.count(F.lit(1)).alias("n_sessions"),
    )


def _partials_job(spark: SparkSession, run: StreamRun, table: str, id_col: str, time_col: str,
                  partials: Callable[[DataFrame], DataFrame]) -> str:
    """Write the partial results of every micro-batch's unseen rows; they add up whatever the arrival order."""
    out = f"{run.work}/partials"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(partials(keep_unseen(batch, f"{run.work}/seen", batch_id, id_col, time_col)), out, batch_id)

    query = (
        read_stream(spark, run.source, table, run.max_files_per_trigger)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", run.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)
    return out


def submissions_per_hour_stream(spark: SparkSession, root: str, source: str | None = None,
                                work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Booking submissions per business and UTC hour of ``submitted_at``, from the request stream."""
    run = _run(spark, root, "booking_requests", "submissions-per-hour", source, work, max_files_per_trigger)
    out = _partials_job(spark, run, "booking_requests", "request_id", "submitted_at",
                        lambda rows: window_counts(rows, "submitted_at", "1 hour"))
    return _window_table(spark, out, "n_requests")


def active_sessions_stream(spark: SparkSession, root: str, source: str | None = None,
                           work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Active sessions and events per business in 15-minute windows of ``ts``, from the event stream."""
    run = _run(spark, root, "session_events", "active-sessions", source, work, max_files_per_trigger)
    out = _partials_job(spark, run, "session_events", "event_id", "ts",
                        lambda rows: window_counts(rows, "ts", "15 minutes"))
    return _window_table(spark, out, "n_events")


# ---------------------------------------------------------------------------
# sessions

SESSION_STATE_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("business_id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("step", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("service_id", T.LongType()),
    T.StructField("booking_date", T.DateType()),
    T.StructField("slot_time", T.StringType()),
    T.StructField("can_proceed", T.BooleanType()),
    T.StructField("can_submit", T.BooleanType()),
    T.StructField("n_events", T.LongType()),
    T.StructField("last_ts", T.TimestampType()),
])


def replay_sessions(spark: SparkSession, root: str, source: str | None = None, work: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Session states from the interaction stream.

    Every micro-batch writes, for the sessions of its unseen events, each
    field's last write in event order. These partial states merge in any order,
    so late events count however late they come; the merged states are resolved
    against their calendars.
    """
    run = _run(spark, root, "session_events", "session-replay", source, work, max_files_per_trigger)
    businesses = read_table(spark, root, "businesses")
    catalog = build_catalog(businesses, read_table(spark, root, "services"), read_table(spark, root, "seed_services"))

    def partials(events: DataFrame) -> DataFrame:
        return sessions.session_partials(sessions.event_writes(events, catalog))

    out = _partials_job(spark, run, "session_events", "event_id", "ts", partials)
    rows = read_batches(spark, out, partials(read_table(spark, root, "session_events")).schema)
    if rows is None:
        return spark.createDataFrame([], SESSION_STATE_SCHEMA)
    return sessions.resolve_state(sessions.merge_partials(rows), businesses)


ANSWER_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("request_seq", T.LongType()),
    T.StructField("business_id", T.LongType()),
    T.StructField("service_id", T.LongType()),
    T.StructField("booking_date", T.DateType()),
    T.StructField("responded_at", T.TimestampType()),
    T.StructField("shown", T.ArrayType(T.StringType())),
    T.StructField("is_fallback", T.BooleanType()),
    T.StructField("is_full", T.BooleanType()),
    T.StructField("is_fresh", T.BooleanType()),
    T.StructField("is_settled", T.BooleanType()),
])


def replay_availability_log(spark: SparkSession, root: str, source: str | None = None, work: str | None = None,
                            max_files_per_trigger: int | None = None,
                            complete_to: dt.datetime | None = None) -> DataFrame:
    """Displayed slot lists from the lookup stream.

    An answer is held until every request its session issued up to its arrival
    is known: until the next-numbered request is there and no earlier one is
    missing, or until the log is complete up to the answer's arrival.
    ``complete_to`` is the instant up to which all requests have arrived; by
    default the log has ended, so nothing more is to come. Pass it while
    requests still arrive, for instance the current time less the longest delay.
    """
    run = _run(spark, root, "availability_requests", "lookup-replay", source, work, max_files_per_trigger)
    businesses, out = read_table(spark, root, "businesses"), f"{run.work}/answers"

    def handle(batch: DataFrame, batch_id: int) -> None:
        requests = batch.select("session_id", F.explode("requests").alias("r")).select("session_id", "r.*")
        answers = lookups.settle_answers(requests, businesses)
        write_batch(answers.select(*ANSWER_SCHEMA.fieldNames()), out, batch_id)

    # The state holds each session's requests, copies counted once, so no log is read again.
    columns = ["request_seq", "business_id", "service_id", "kind", "booking_date", "issued_at", "responded_at", "failed", "slots"]
    stream = read_stream(spark, run.source, "availability_requests", run.max_files_per_trigger)
    per_session = stream.groupBy("session_id").agg(F.collect_set(F.struct(*columns)).alias("requests"))
    query = (
        per_session.writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start()
    )
    _drain(query)
    rows = read_batches(spark, out, ANSWER_SCHEMA)
    if rows is None:
        rows = spark.createDataFrame([], ANSWER_SCHEMA).withColumn(BATCH_COL, F.lit(0))
    current = newest_versions(rows, ["session_id", "request_seq"], ANSWER_SCHEMA.fieldNames()).where("is_fresh")
    if complete_to is not None:
        current = current.where(F.col("is_settled") | (F.col("responded_at") <= instant(complete_to)))
    return current.drop("responded_at", "is_fresh", "is_settled")


# ---------------------------------------------------------------------------
# booking intake

def intake_booking_requests(spark: SparkSession, root: str, source: str | None = None, work: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Outcome of every distinct request from the submission stream."""
    run = _run(spark, root, "booking_requests", "intake", source, work, max_files_per_trigger)
    intake = IntakeStream(spark, root, run.source, run.work, run.max_files_per_trigger)
    intake.start(spark)
    return intake.outcomes(spark)


def upsert_contacts(spark: SparkSession, root: str, source: str | None = None, work: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest successful contact per business and client, upserted from the outcome stream."""
    run = _run(spark, root, "booking_requests", "contacts", source, work, max_files_per_trigger)
    intake = IntakeStream(spark, root, run.source, run.work, run.max_files_per_trigger)
    intake.start(spark)
    return intake.contacts(spark)

"""Booking-request operators: validation, double-submit guard, payloads, lookup and admission.

Admission is first come, first served per business and booking date. Three
facts keep it parallel and skew-proof without pairing requests with bookings
or with each other:

* A request's own eligibility (a template start that has not passed, and no
  stored booking blocking it when it was submitted) depends on nothing but the
  request and aggregated booking summaries, each bounded per key (see
  :func:`booking_block_summaries`).
* Two requests with the same start and the same (whole-minute) length occupy
  the same interval, so only the earliest *eligible* one of each such pair can
  ever be admitted. Reducing to it is a ``min`` aggregate that Spark combines
  map-side, leaving at most ten starts times the distinct lengths per day.
* The ordered fold then runs over that bounded remainder per business-day.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.calendar import (
    is_past_slot,
    is_template_time,
    local_date,
    local_minute,
    open_days,
    slot_minute,
    template_array,
    zone_or_default,
)
from slotwise.functions.phones import is_valid_mask, mask_phone, phone_digits
from slotwise.functions.text import clean, collapse
from slotwise.functions.durations import label_minutes
from slotwise.operators.availability import (
    CONFIRMED,
    DEFAULT_HOLD_MINUTES,
    PENDING,
    booking_minutes,
    hold_minutes,
    template_slots,
)

CONFLICT_CODE = "TIME_SLOT_UNAVAILABLE"
MICROS_PER_MINUTE = 60_000_000

REQUEST_COLUMNS = [
    "request_id", "session_id", "client_id", "business_id", "service_id", "booking_date", "slot_time",
    "customer_name", "customer_phone", "customer_notes", "submitted_at", "finished_at", "ingested_at",
]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; repeated deliveries of a request are identical copies."""
    return requests.dropDuplicates(["request_id"])


def has_selection(c_service: Column, c_date: Column, c_slot: Column) -> Column:
    return c_service.isNotNull() & c_date.isNotNull() & c_slot.isNotNull() & (c_slot != "")


def normalize_phones(requests: DataFrame) -> DataFrame:
    masked = mask_phone("customer_phone")
    return requests.select(
        "request_id",
        "customer_phone",
        F.length(phone_digits("customer_phone")).cast("int").alias("n_digits"),
        masked.alias("masked_phone"),
        is_valid_mask(masked).alias("is_valid"),
    )


def with_checks(requests: DataFrame) -> DataFrame:
    """Requests with their cleaned name, masked phone and the outcome of each check as further columns."""
    checked = (
        requests.withColumn("clean_name", clean("customer_name"))
        .withColumn("masked_phone", mask_phone("customer_phone"))
        .withColumn("has_selection", has_selection(F.col("service_id"), F.col("booking_date"), F.col("slot_time")))
    )
    checked = checked.withColumn("name_ok", F.col("clean_name") != "").withColumn(
        "phone_ok", is_valid_mask(F.col("masked_phone"))
    )
    return checked.withColumn("is_valid", F.col("has_selection") & F.col("name_ok") & F.col("phone_ok"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Selection, name and phone checks per request; rejects are kept with their flags."""
    return with_checks(requests).select(
        "request_id", "business_id", "clean_name", "masked_phone", "has_selection", "name_ok", "phone_ok", "is_valid",
        F.when(~F.col("has_selection"), F.lit("incomplete_selection"))
        .when(~F.col("name_ok"), F.lit("blank_name"))
        .when(~F.col("phone_ok"), F.lit("short_phone"))
        .alias("reason"),
    )


def dedupe_submissions(requests: DataFrame) -> DataFrame:
    """Drop submits a session sent while its last accepted, valid submit was still in flight.

    Incomplete submits are not kept and take no lock, so they are decided apart.
    A kept valid submit holds the lock until it finished (for good when it never
    did). Complete submits are sorted within their sessions, which spills to
    disk, and pass through one at a time, so a session may have any number.
    """

    def hold_locks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Decide submits that come session by session in order, remembering only the end of the current lock."""
        session, lock_end = None, -inf
        for batch in batches:
            kept = []
            columns = (batch.column(name).to_pylist() for name in ("session_id", "start", "end", "is_valid"))
            for current, start, end, is_valid in zip(*columns, strict=True):
                if current != session:
                    session, lock_end = current, -inf
                in_flight = lock_end == inf or (start is not None and start < lock_end)
                if is_valid and not in_flight:
                    lock_end = inf if end is None else end
                kept.append(not in_flight)
            yield pa.RecordBatch.from_arrays(
                [batch.column("request_id"), batch.column("session_id"), pa.array(kept, pa.bool_())],
                names=["request_id", "session_id", "kept"],
            )

    rows = with_checks(requests).select(
        "request_id", "session_id", "has_selection", "is_valid",
        F.unix_micros("submitted_at").alias("start"), F.unix_micros("finished_at").alias("end"),
    )
    incomplete = rows.where(~F.col("has_selection")).select(
        "request_id", "session_id", F.lit(False).alias("kept"), F.lit("incomplete").alias("reason")
    )
    in_order = rows.where("has_selection").repartition("session_id").sortWithinPartitions("session_id", "start", "request_id")
    decided = in_order.mapInArrow(hold_locks, "request_id bigint, session_id bigint, kept boolean")
    return decided.withColumn("reason", F.when(~F.col("kept"), F.lit("in_flight"))).unionByName(incomplete)


def accepted_requests(requests: DataFrame, deduped: DataFrame) -> DataFrame:
    """Requests kept by the double-submit guard and valid, with their checks."""
    return with_checks(requests).where("is_valid").join(deduped.where("kept").select("request_id"), "request_id")


def booking_payloads(accepted: DataFrame) -> DataFrame:
    """Canonical six-field record of each accepted request, white space collapsed."""
    return accepted.select(
        "request_id",
        "service_id",
        F.date_format("booking_date", "yyyy-MM-dd").alias("booking_date_iso"),
        "slot_time",
        collapse("customer_name").alias("customer_name"),
        collapse(mask_phone("customer_phone")).alias("customer_phone"),
        collapse("customer_notes").alias("customer_notes"),
    )


def offered_selections(accepted: DataFrame, catalog: DataFrame, businesses: DataFrame) -> DataFrame:
    """Accepted requests whose service is in their business catalog and whose date was offered.

    The offered days are the booking calendar as of the request's own
    submission instant, in its business's zone.
    """
    zones = businesses.select("business_id", zone_or_default("timezone").alias("zone"))
    entries = catalog.select("business_id", "service_id", "title", "duration")
    rows = accepted.join(entries, ["business_id", "service_id"]).join(zones, "business_id")
    today = local_date("submitted_at", "zone")
    offered = open_days(today)
    rows = rows.withColumn("day_index", F.array_position(offered, F.col("booking_date")) - 1)
    return rows.where(F.col("day_index") >= 0).select(
        "request_id", "business_id", "service_id", "booking_date", "slot_time", "submitted_at", "title", "duration",
        label_minutes("duration").alias("minutes"), F.col("day_index").cast("int").alias("day_index"),
    )


def resolve_selection(offered: DataFrame) -> DataFrame:
    """What each offered selection refers to: the service's title and length, and the day's place in the calendar."""
    return offered.drop("slot_time", "submitted_at")


def booking_block_summaries(current: DataFrame, businesses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bounded summaries of when stored bookings block each template start.

    For start ``s`` a booking ``[a, e)`` with ``e > s`` collides with a request
    of ``D`` minutes exactly when ``gap = max(a - s, 0) < D``.

    * Confirmed bookings block from their ``created_at`` on. Per business, date
      and ``s`` they reduce to the earliest ``created_at`` per gap value: at
      most one row per minute of the day.
    * Pending bookings block during ``[created_at, created_at + hold)``. With
      time cut into buckets of one hold length, a request in bucket ``k`` can
      only be blocked by a hold taken in bucket ``k`` (if taken at or before
      it) or ``k - 1`` (if taken less than one hold before it). Per bucket and
      gap value the earliest and latest ``created_at`` decide both tests.
    """
    holds = businesses.select("business_id", hold_minutes(F.col("pending_hold_minutes")).alias("hold"))
    rows = booking_minutes(current.where(F.col("status").isin(CONFIRMED, PENDING)))
    rows = rows.join(holds, "business_id", "left").withColumn("hold", F.coalesce("hold", F.lit(DEFAULT_HOLD_MINUTES)))
    spread = rows.where(F.col("start_minute").isNotNull()).select(
        "business_id", "booking_date", "status", "created_at", "hold", "start_minute", "end_minute",
        F.explode(template_slots()).alias("t"),
    ).where(F.col("end_minute") > F.col("t.slot_minute")).select(
        "business_id", "booking_date", "status", "created_at", "hold",
        F.col("t.slot_minute").alias("slot_minute"),
        F.greatest(F.col("start_minute") - F.col("t.slot_minute"), F.lit(0)).alias("gap"),
    )
    confirmed = (
        spread.where(F.col("status") == CONFIRMED)
        .groupBy("business_id", "booking_date", "slot_minute", "gap")
        .agg(F.min("created_at").alias("since"))
        .groupBy("business_id", "booking_date", "slot_minute")
        .agg(F.collect_list(F.struct("gap", "since")).alias("confirmed_blocks"))
    )
    bucket = F.floor(F.unix_micros("created_at") / (F.col("hold") * MICROS_PER_MINUTE))
    pending = (
        spread.where((F.col("status") == PENDING) & (F.col("hold") > 0))
        .withColumn("bucket", bucket)
        .groupBy("business_id", "booking_date", "slot_minute", "bucket", "gap")
        .agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))
        .groupBy("business_id", "booking_date", "slot_minute", "bucket")
        .agg(F.collect_list(F.struct("gap", "first", "last")).alias("holds"))
    )
    return confirmed, pending


def admission_candidates(offered: DataFrame, current: DataFrame, businesses: DataFrame) -> DataFrame:
    """Offered selections with their start, whole-minute length and own eligibility."""
    zones = businesses.select(
        "business_id", zone_or_default("timezone").alias("zone"),
        hold_minutes(F.col("pending_hold_minutes")).alias("hold"),
    )
    rows = (
        offered.select("request_id", "business_id", "booking_date", "slot_time", "submitted_at", "minutes")
        .join(zones, "business_id", "left")
        .withColumn("zone", zone_or_default("zone"))
        .withColumn("hold", F.coalesce("hold", F.lit(DEFAULT_HOLD_MINUTES)))
    )
    need = F.when(F.col("minutes") > 0, F.ceil("minutes")).otherwise(F.lit(1)).cast("bigint")
    start = F.when(is_template_time("slot_time"), slot_minute("slot_time"))
    past = is_past_slot(
        F.col("booking_date"), start, local_date("submitted_at", "zone"), local_minute("submitted_at", "zone")
    )
    rows = rows.withColumn("slot_minute", start).withColumn("need", need).withColumn(
        "on_grid", start.isNotNull() & ~F.coalesce(past, F.lit(False))
    )
    confirmed, pending = booking_block_summaries(current, businesses)
    t = F.col("submitted_at")
    rows = rows.withColumn(
        "bucket", F.when(F.col("hold") > 0, F.floor(F.unix_micros(t) / (F.col("hold") * MICROS_PER_MINUTE)))
    )
    key = ["business_id", "booking_date", "slot_minute"]
    prev = pending.select(*key, (F.col("bucket") + 1).alias("bucket"), F.col("holds").alias("prev_holds"))
    rows = (
        rows.join(confirmed, key, "left")
        .join(pending, key + ["bucket"], "left")
        .join(prev, key + ["bucket"], "left")
    )
    hold_start = F.timestamp_add("MINUTE", -F.col("hold"), t)
    blocked = (
        F.exists(F.coalesce("confirmed_blocks", F.array()), lambda b: (b["gap"] < F.col("need")) & (b["since"] <= t))
        | F.exists(F.coalesce("holds", F.array()), lambda b: (b["gap"] < F.col("need")) & (b["first"] <= t))
        | F.exists(F.coalesce("prev_holds", F.array()), lambda b: (b["gap"] < F.col("need")) & (b["last"] > hold_start))
    )
    return rows.select(
        "request_id", "business_id", "booking_date", "slot_time", "submitted_at", "slot_minute", "need",
        (F.col("on_grid") & ~F.coalesce(blocked, F.lit(False))).alias("eligible"),
    )


# Ordered fold over one business-day's remaining candidates: admit when the
# interval misses every interval admitted before it.
_ADMIT_FOLD = """
aggregate(
  array_sort(cands),
  CAST(array() AS ARRAY<STRUCT<request_id: BIGINT, s: BIGINT, e: BIGINT>>),
  (acc, x) -> CASE
    WHEN exists(acc, a -> a.s < x.s + x.need AND x.s < a.e) THEN acc
    ELSE array_append(acc, named_struct('request_id', x.request_id, 's', x.s, 'e', x.s + x.need))
  END)
"""


def admit_bookings(candidates: DataFrame) -> DataFrame:
    """First come, first served per business and date; admitted intervals never overlap."""
    eligible = candidates.where("eligible")
    firsts = eligible.groupBy("business_id", "booking_date", "slot_minute", "need").agg(
        F.min(F.struct("submitted_at", "request_id")).alias("first")
    )
    per_day = firsts.groupBy("business_id", "booking_date").agg(
        F.collect_list(
            F.struct(
                F.col("first.submitted_at").alias("submitted_at"),
                F.col("first.request_id").alias("request_id"),
                F.col("slot_minute").cast("bigint").alias("s"),
                F.col("need"),
            )
        ).alias("cands")
    )
    admitted = per_day.select(F.explode(F.expr(_ADMIT_FOLD)).alias("a")).select(
        F.col("a.request_id").alias("request_id"), F.lit(True).alias("admitted")
    )
    decided = candidates.join(admitted, "request_id", "left")
    success = F.coalesce(F.col("admitted"), F.lit(False))
    return decided.select(
        "request_id", "business_id", "booking_date", "slot_time",
        success.alias("success"),
        F.when(~success, F.lit(CONFLICT_CODE)).alias("code"),
    )


def conflict_alternatives(offered: DataFrame, candidates: DataFrame, admission: DataFrame, current: DataFrame,
                          businesses: DataFrame) -> DataFrame:
    """Times at which each refused request would have been admitted instead, on its date and for its service.

    Every template time is tried against the stored bookings like a request of
    its own. Requests admitted earlier that day are at most one per template
    time, so they travel as one short list per business and date.
    """
    day = ["business_id", "booking_date"]
    refused = offered.join(admission.where("NOT success").select("request_id"), "request_id", "left_semi")
    tries = admission_candidates(refused.withColumn("slot_time", F.explode(template_array())), current, businesses)
    end = F.col("slot_minute") + F.col("need")
    admitted = candidates.join(admission.where("success").select("request_id"), "request_id", "left_semi")
    taken = admitted.groupBy(*day).agg(F.collect_list(
        F.struct(F.struct("submitted_at", "request_id").alias("turn"), F.col("slot_minute").alias("start"), end.alias("end"))
    ).alias("taken"))
    overlaps = F.exists("taken", lambda t: (
        (t["turn"] < F.struct("submitted_at", "request_id")) & (t["start"] < end) & (F.col("slot_minute") < t["end"])
    ))
    free = tries.where("eligible").join(taken, day, "left").where(~F.coalesce(overlaps, F.lit(False)))
    listed = free.groupBy("request_id").agg(F.sort_array(F.collect_list("slot_time")).alias("alternatives"))
    alternatives = F.coalesce("alternatives", F.array().cast("array<string>"))
    return refused.join(listed, "request_id", "left").select(
        "request_id", "business_id", "service_id", "booking_date", "slot_time",
        alternatives.alias("alternatives"), (F.size(alternatives) == 0).alias("day_full"),
    )


def request_outcomes(requests: DataFrame, deduped: DataFrame, admission: DataFrame) -> DataFrame:
    """One outcome per distinct request: the first step that stopped it, else admitted or conflict."""
    rows = (
        with_checks(requests).select("request_id", "business_id", "session_id", "is_valid")
        .join(deduped.select("request_id", "kept", F.col("reason").alias("dedupe_reason")), "request_id", "left")
        .join(admission.select("request_id", "success"), "request_id", "left")
    )
    status = (
        F.when(~F.col("kept"), F.col("dedupe_reason"))
        .when(~F.col("is_valid"), F.lit("invalid"))
        .when(F.col("success").isNull(), F.lit("unavailable"))
        .when(F.col("success"), F.lit("admitted"))
        .otherwise(F.lit("conflict"))
    )
    return outcome_details(rows.withColumn("status", status))


def outcome_details(rows: DataFrame) -> DataFrame:
    """What the status of each request tells its client."""
    return rows.select(
        "request_id", "business_id", "session_id", "status",
        (F.col("status") == "admitted").alias("success"),
        F.when(F.col("status").isin("unavailable", "conflict"), F.lit(CONFLICT_CODE)).alias("code"),
        F.when(F.col("status") == "admitted", F.col("request_id")).alias("booking_id"),
    )


def stored_bookings(outcomes: DataFrame, requests: DataFrame, payloads: DataFrame, resolved: DataFrame) -> DataFrame:
    """Admitted requests as stored bookings: payload text, catalog minutes, submission time."""
    admitted = outcomes.where(F.col("status") == "admitted").select("request_id")
    return (
        admitted.join(requests.select("request_id", "business_id", "service_id", "booking_date", "slot_time", "submitted_at"), "request_id")
        .join(payloads.select("request_id", "customer_name", "customer_phone", "customer_notes"), "request_id")
        .join(resolved.select("request_id", "minutes"), "request_id")
        .select(
            F.col("request_id").alias("booking_id"),
            "business_id", "service_id", "booking_date", "slot_time",
            F.col("minutes").cast("int").alias("duration_minutes"),
            "customer_name", "customer_phone", "customer_notes",
            F.col("submitted_at").alias("created_at"),
        )
    )


def latest_contacts(outcomes: DataFrame, requests: DataFrame, validated: DataFrame) -> DataFrame:
    """Per business and browser client: name and phone of the latest admitted request."""
    admitted = (
        outcomes.where(F.col("status") == "admitted").select("request_id")
        .join(requests.select("request_id", "business_id", "client_id", "submitted_at"), "request_id")
        .join(validated.select("request_id", "clean_name", "masked_phone"), "request_id")
    )
    latest = admitted.groupBy("business_id", "client_id").agg(
        F.max_by(F.struct("clean_name", "masked_phone", "request_id", "submitted_at"),
                 F.struct("submitted_at", "request_id")).alias("c")
    )
    return latest.select(
        "business_id", "client_id",
        F.col("c.clean_name").alias("name"), F.col("c.masked_phone").alias("phone"),
        F.col("c.request_id").alias("last_request_id"), F.col("c.submitted_at").alias("last_submitted_at"),
    )

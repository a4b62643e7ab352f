"""Admission, double-submit guard and blocking rules on small hand-made rows."""

from __future__ import annotations

import datetime as dt

from slotwise.operators import bookings

T0 = dt.datetime(2024, 1, 16, 12, 0, tzinfo=dt.timezone.utc)
DAY = dt.date(2024, 1, 20)


def candidates(spark, rows):
    schema = ("request_id bigint, business_id bigint, booking_date date, slot_time string, submitted_at timestamp, "
              "slot_minute int, need bigint, eligible boolean")
    return spark.createDataFrame(rows, schema)


def test_refused_requests_block_nothing(spark):
    rows = [
        (1, 7, DAY, "13:00", T0, 780, 120, True),
        (2, 7, DAY, "14:00", T0 + dt.timedelta(seconds=1), 840, 120, True),
        (3, 7, DAY, "15:00", T0 + dt.timedelta(seconds=2), 900, 60, True),
    ]
    result = {r.request_id: r.success for r in bookings.admit_bookings(candidates(spark, rows)).collect()}
    assert result == {1: True, 2: False, 3: True}


def test_first_come_first_served_and_touching_intervals_fit(spark):
    rows = [
        (10, 7, DAY, "09:00", T0 + dt.timedelta(minutes=5), 540, 60, True),
        (11, 7, DAY, "09:00", T0, 540, 60, True),
        (12, 7, DAY, "10:00", T0 + dt.timedelta(minutes=9), 600, 60, True),
        (13, 8, DAY, "09:00", T0 + dt.timedelta(minutes=9), 540, 60, True),
        (14, 7, DAY, "11:00", T0, 660, 30, False),
    ]
    out = {r.request_id: (r.success, r.code) for r in bookings.admit_bookings(candidates(spark, rows)).collect()}
    assert out[11] == (True, None)
    assert out[10] == (False, "TIME_SLOT_UNAVAILABLE")
    assert out[12][0] and out[13][0]
    assert out[14] == (False, "TIME_SLOT_UNAVAILABLE")


def test_same_slot_and_length_only_earliest_eligible_counts(spark):
    rows = [
        (20, 7, DAY, "13:00", T0, 780, 60, False),
        (21, 7, DAY, "13:00", T0 + dt.timedelta(seconds=1), 780, 60, True),
        (22, 7, DAY, "13:00", T0 + dt.timedelta(seconds=2), 780, 60, True),
        (23, 7, DAY, "13:00", T0 + dt.timedelta(seconds=3), 780, 30, True),
    ]
    out = {r.request_id: r.success for r in bookings.admit_bookings(candidates(spark, rows)).collect()}
    assert out == {20: False, 21: True, 22: False, 23: False}


def blocking_inputs(spark, booking_rows, request_rows, hold=15):
    businesses = spark.createDataFrame(
        [(7, "Studio", None, None, "America/Sao_Paulo", hold)],
        "business_id bigint, business_name string, whatsapp_number string, address string, timezone string, "
        "pending_hold_minutes int",
    )
    current = spark.createDataFrame(
        [(i, 7, 1, DAY, slot, minutes, status, "x", None, None, created, created)
         for i, slot, minutes, status, created in booking_rows],
        "booking_id bigint, business_id bigint, service_id bigint, booking_date date, slot_time string, "
        "duration_minutes int, status string, customer_name string, customer_phone string, customer_notes string, "
        "created_at timestamp, updated_at timestamp",
    )
    offered = spark.createDataFrame(
        [(rid, 7, DAY, slot, at, minutes) for rid, slot, at, minutes in request_rows],
        "request_id bigint, business_id bigint, booking_date date, slot_time string, submitted_at timestamp, minutes double",
    )
    cands = bookings.admission_candidates(offered, current, businesses)
    return {r.request_id: r.eligible for r in cands.collect()}


def test_pending_holds_block_only_while_held(spark):
    created = T0
    eligible = blocking_inputs(
        spark,
        [(1, "14:00", 60, "pending", created)],
        [
            (100, "14:00", created - dt.timedelta(minutes=1), 60.0),
            (101, "14:00", created + dt.timedelta(minutes=10), 60.0),
            (102, "14:00", created + dt.timedelta(minutes=15), 60.0),
            (103, "13:00", created + dt.timedelta(minutes=5), 60.0),
            (104, "13:00", created + dt.timedelta(minutes=5), 61.0),
            (105, "14:00", created + dt.timedelta(minutes=29), 60.0),
        ],
    )
    assert eligible == {100: True, 101: False, 102: True, 103: True, 104: False, 105: True}


def test_confirmed_bookings_block_from_creation_and_cancelled_never(spark):
    eligible = blocking_inputs(
        spark,
        [(1, "10:00", 0, "confirmed", T0), (2, "16:00", 120, "cancelled", T0 - dt.timedelta(days=1))],
        [
            (200, "10:00", T0 - dt.timedelta(seconds=1), 30.0),
            (201, "10:00", T0, 30.0),
            (202, "09:00", T0 + dt.timedelta(days=1), 60.0),
            (203, "09:00", T0 + dt.timedelta(days=1), 61.0),
            (204, "16:00", T0, 60.0),
            (205, "12:00", T0, 60.0),
        ],
    )
    assert eligible == {200: True, 201: False, 202: True, 203: False, 204: True, 205: False}


def requests_frame(spark, rows):
    return spark.createDataFrame(
        rows,
        "request_id bigint, session_id bigint, client_id bigint, business_id bigint, service_id bigint, "
        "booking_date date, slot_time string, customer_name string, customer_phone string, customer_notes string, "
        "submitted_at timestamp, finished_at timestamp, ingested_at timestamp",
    )


def test_in_flight_submits_are_dropped(spark):
    def s(sec):
        return T0 + dt.timedelta(seconds=sec)

    rows = [
        (1, 9, 1, 7, 5, DAY, "10:00", "Ana", "11900001234", None, s(0), s(10), s(0)),
        (2, 9, 1, 7, 5, DAY, "10:00", "Ana", "11900001234", None, s(5), s(20), s(5)),
        (3, 9, 1, 7, 5, DAY, "10:00", "Ana", "11900001234", None, s(12), s(13), s(12)),
        (4, 9, 1, 7, None, DAY, "10:00", "Ana", "11900001234", None, s(12.5), None, s(13)),
        (5, 9, 1, 7, 5, DAY, "10:00", " <> ", "11900001234", None, s(12.7), None, s(13)),
        (6, 9, 1, 7, 5, DAY, "10:00", "Ana", "11900001234", None, s(13), None, s(13)),
        (7, 9, 1, 7, 5, DAY, "10:00", "Ana", "11900001234", None, s(99), None, s(99)),
    ]
    out = {r.request_id: (r.kept, r.reason) for r in bookings.dedupe_submissions(requests_frame(spark, rows)).collect()}
    assert out == {
        1: (True, None), 2: (False, "in_flight"), 3: (True, None), 4: (False, "incomplete"),
        5: (False, "in_flight"), 6: (True, None), 7: (False, "in_flight"),
    }


def test_validation_reasons(spark):
    rows = [
        (1, 1, 1, 7, 5, DAY, "10:00", " Cliente  1 ", "1130001234", None, T0, None, T0),
        (2, 2, 1, 7, 5, DAY, "", "Ana", "11900001234", None, T0, None, T0),
        (3, 3, 1, 7, 5, DAY, "10:00", " <> ", "11900001234", None, T0, None, T0),
        (4, 4, 1, 7, 5, DAY, "10:00", "Ana", "113000123", None, T0, None, T0),
    ]
    out = {r.request_id: (r.is_valid, r.reason, r.clean_name)
           for r in bookings.validate_requests(requests_frame(spark, rows)).collect()}
    assert out == {
        1: (True, None, "Cliente  1"), 2: (False, "incomplete_selection", "Ana"),
        3: (False, "blank_name", ""), 4: (False, "short_phone", "Ana"),
    }

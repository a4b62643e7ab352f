"""Appointment stamps, messages, links and iCalendar text on small hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from slotwise.operators import exports

AS_OF = dt.datetime(2024, 3, 12, 17, 0, tzinfo=dt.timezone.utc)


@pytest.fixture()
def inputs(spark):
    # Invented business and customer, made up for the test.
    businesses = spark.createDataFrame(
        [(7, "Studio Bela", "+55 (11) 4000-1234", "Rua A, 1", None, 15),
         (8, "Casa", None, None, "America/Manaus", 15)],
        "business_id bigint, business_name string, whatsapp_number string, address string, timezone string, "
        "pending_hold_minutes int",
    )
    requests = spark.createDataFrame(
        [(1, 7, dt.date(2024, 1, 16), "19:00", "traga a b!\nobrigada"),
         (2, 8, dt.date(2024, 3, 5), "15:00", "  "),
         (3, 7, dt.date(2024, 3, 5), "09:00", None)],
        "request_id bigint, business_id bigint, booking_date date, slot_time string, customer_notes string",
    )
    resolved = spark.createDataFrame(
        [(1, "Corte", 120.0), (2, None, 0.0), (3, "Escova", 45.5)],
        "request_id bigint, title string, minutes double",
    )
    validated = spark.createDataFrame(
        [(1, "Ana Lima", "(11) 90000-1234"), (2, "", "(11) 90000-1234"), (3, "Bia", "(11) 90000-1234")],
        "request_id bigint, clean_name string, masked_phone string",
    )
    admitted = spark.createDataFrame([(1,), (2,), (3,)], "request_id bigint")
    return admitted, requests, resolved, validated, businesses


def test_appointment_intervals(inputs):
    rows = {r.request_id: r for r in exports.appointment_intervals(*inputs).collect()}
    first = rows[1]
    assert first.start_local == dt.datetime(2024, 1, 16, 19, 0)
    assert first.end_local == dt.datetime(2024, 1, 16, 21, 0)
    assert (first.start_utc, first.end_utc) == ("20240116T220000Z", "20240117T000000Z")
    assert first.title == "Corte - Studio Bela"
    assert first.description == "Cliente: Ana Lima\nObservações: traga a b!\nobrigada"
    second = rows[2]
    assert second.start_local == second.end_local
    assert (second.start_utc, second.title, second.description) == ("20240305T190000Z", "Casa", "")
    assert rows[3].end_local == dt.datetime(2024, 3, 5, 9, 45)


def test_confirmation_outbox(inputs):
    rows = {r.request_id: r for r in exports.confirmation_outbox(*inputs).collect()}
    first = rows[1]
    assert first.summary == "16/jan às 19:00"
    lines = first.message.split("\n")
    assert len(lines) == 10  # the notes themselves hold one line feed
    assert lines[1] == "" and lines[5] == "" and "Studio Bela" in lines[0]
    assert "16/jan (ter)" in lines[3] and "19:00" in lines[4]
    assert first.chat_link.startswith("https://wa.me/551140001234?text=")
    assert "%0A" in first.chat_link and " " not in first.chat_link and "b!" in first.chat_link
    assert rows[2].chat_link is None
    assert rows[2].message.split("\n")[-1].endswith("Nenhuma")
    assert rows[3].summary == "5/mar às 09:00"


def test_calendar_link_and_ics(spark, inputs):
    appointments = exports.appointment_intervals(*inputs)
    businesses = inputs[-1]
    links = {r.request_id: r.calendar_link for r in exports.calendar_links(appointments, businesses).collect()}
    assert links[1] == (
        "https://calendar.example.invalid/render?action=TEMPLATE&text=Corte+-+Studio+Bela"
        "&dates=20240116T220000Z%2F20240117T000000Z&location=Rua+A%2C+1"
        "&details=Cliente%3A+Ana+Lima%0AObserva%C3%A7%C3%B5es%3A+traga+a+b%21%0Aobrigada"
    )
    docs = {r.request_id: r.ics for r in exports.ics_documents(appointments, businesses, AS_OF).collect()}
    lines = docs[1].split("\r\n")
    assert len(lines) == 13 and not docs[1].endswith("\r\n")
    assert lines[4] == "UID:1@agenda" and lines[5] == "DTSTAMP:20240312T170000Z"
    assert lines[9] == "DESCRIPTION:Cliente: Ana Lima\\nObservações: traga a b!\\nobrigada"
    assert lines[10] == "LOCATION:Rua A, 1"
    assert docs[2].split("\r\n")[10] == "LOCATION:"

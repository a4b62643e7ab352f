"""Export operators: appointments, confirmation messages, calendar links and iCalendar text.

Nothing is sent: the jobs produce the texts and links a booking page would
hand to a messaging app or a calendar, one row per admitted booking.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.calendar import month_label, slot_minute, utc_stamp, weekday_label, zone_or_default
from slotwise.functions.formatting import form_encode, uri_component_encode
from slotwise.functions.phones import phone_digits
from slotwise.functions.text import clean

CHAT_URL = "https://wa.me/"
CALENDAR_URL = "https://calendar.example.invalid/render"
EMPTY_NOTES = "Nenhuma"
ICS_PRODUCT = "-//Agenda//Agendamento//PT-BR"
ICS_UID_DOMAIN = "agenda"


@dataclass(frozen=True)
class MessageTemplate:
    """Wording of the nine-line confirmation message; ``{}`` marks the value."""

    greeting: str = "Olá, {}! Quero confirmar meu agendamento:"
    service: str = "Serviço: {}"
    date: str = "Data: {}"
    time: str = "Horário: {}"
    name: str = "Nome: {}"
    phone: str = "Telefone: {}"
    notes: str = "Observações: {}"


def _fill(template: str, value: Column) -> Column:
    before, _, after = template.partition("{}")
    return F.concat(F.lit(before), value, F.lit(after))


def appointment_intervals(admitted: DataFrame, requests: DataFrame, resolved: DataFrame,
                          validated: DataFrame, businesses: DataFrame) -> DataFrame:
    """Wall-clock start and end, UTC stamps, title and description of each admitted booking."""
    biz = businesses.select("business_id", "business_name", zone_or_default("timezone").alias("zone"))
    rows = (
        admitted.select("request_id")
        .join(requests.select("request_id", "business_id", "booking_date", "slot_time", "customer_notes"), "request_id")
        .join(resolved.select("request_id", "title", "minutes"), "request_id")
        .join(validated.select("request_id", "clean_name"), "request_id")
        .join(biz, "business_id", "left")
        .withColumn("zone", zone_or_default("zone"))
    )
    start = F.timestamp_add("MINUTE", slot_minute("slot_time"), F.col("booking_date").cast("timestamp_ntz"))
    end = F.timestamp_add("MINUTE", F.col("minutes").cast("int"), start)
    notes = clean("customer_notes")
    description = F.concat_ws(
        "\n",
        F.when(F.col("clean_name") != "", F.concat(F.lit("Cliente: "), F.col("clean_name"))),
        F.when(notes != "", F.concat(F.lit("Observações: "), notes)),
    )
    title = F.when(F.col("title").isNull(), F.col("business_name")).otherwise(
        F.concat(F.col("title"), F.lit(" - "), F.col("business_name"))
    )
    return rows.select(
        "request_id",
        "business_id",
        start.alias("start_local"),
        end.alias("end_local"),
        utc_stamp(start, F.col("zone")).alias("start_utc"),
        utc_stamp(end, F.col("zone")).alias("end_utc"),
        title.alias("title"),
        description.alias("description"),
    )


def confirmation_outbox(admitted: DataFrame, requests: DataFrame, resolved: DataFrame,
                        validated: DataFrame, businesses: DataFrame,
                        template: MessageTemplate = MessageTemplate()) -> DataFrame:
    """Summary label, nine-line message and chat link to the business per admitted booking."""
    biz = businesses.select("business_id", "business_name", "whatsapp_number")
    rows = (
        admitted.select("request_id")
        .join(requests.select("request_id", "business_id", "booking_date", "slot_time", "customer_notes"), "request_id")
        .join(resolved.select("request_id", "title"), "request_id")
        .join(validated.select("request_id", "clean_name", "masked_phone"), "request_id")
        .join(biz, "business_id", "left")
    )
    day = F.dayofmonth("booking_date").cast("string")
    month = month_label("booking_date")
    notes = clean("customer_notes")
    date_text = F.concat(day, F.lit("/"), month, F.lit(" ("), weekday_label("booking_date"), F.lit(")"))
    message = F.concat_ws(
        "\n",
        _fill(template.greeting, F.coalesce("business_name", F.lit(""))),
        F.lit(""),
        _fill(template.service, F.coalesce("title", F.lit(""))),
        _fill(template.date, date_text),
        _fill(template.time, F.col("slot_time")),
        F.lit(""),
        _fill(template.name, F.col("clean_name")),
        _fill(template.phone, F.col("masked_phone")),
        _fill(template.notes, F.when(notes == "", F.lit(EMPTY_NOTES)).otherwise(notes)),
    )
    link = F.when(
        F.col("whatsapp_number").isNotNull(),
        F.concat(F.lit(CHAT_URL), phone_digits("whatsapp_number"), F.lit("?text="), uri_component_encode(message)),
    )
    return rows.select(
        "request_id",
        "business_id",
        F.concat(day, F.lit("/"), month, F.lit(" às "), F.col("slot_time")).alias("summary"),
        message.alias("message"),
        link.alias("chat_link"),
    )


def calendar_links(appointments: DataFrame, businesses: DataFrame, base_url: str = CALENDAR_URL) -> DataFrame:
    """Add-to-calendar link per appointment, form-encoded, parameters in fixed order."""
    rows = appointments.join(businesses.select("business_id", "address"), "business_id", "left")
    link = F.concat(
        F.lit(base_url + "?action=TEMPLATE&text="), form_encode("title"),
        F.lit("&dates="), form_encode(F.concat(F.col("start_utc"), F.lit("/"), F.col("end_utc"))),
        F.lit("&location="), form_encode(F.coalesce("address", F.lit(""))),
        F.lit("&details="), form_encode("description"),
    )
    return rows.select("request_id", "business_id", link.alias("calendar_link"))


def ics_documents(appointments: DataFrame, businesses: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One iCalendar document per appointment: 13 CRLF-joined lines, no folding, no final CRLF."""
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc)
    stamp = as_of.strftime("%Y%m%dT%H%M%SZ")
    rows = appointments.join(businesses.select("business_id", "address"), "business_id", "left")
    lines = [
        F.lit("BEGIN:VCALENDAR"),
        F.lit("VERSION:2.0"),
        F.lit("PRODID:" + ICS_PRODUCT),
        F.lit("BEGIN:VEVENT"),
        F.concat(F.lit("UID:"), F.col("request_id").cast("string"), F.lit("@" + ICS_UID_DOMAIN)),
        F.lit("DTSTAMP:" + stamp),
        F.concat(F.lit("DTSTART:"), F.col("start_utc")),
        F.concat(F.lit("DTEND:"), F.col("end_utc")),
        F.concat(F.lit("SUMMARY:"), F.coalesce("title", F.lit(""))),
        F.concat(F.lit("DESCRIPTION:"), F.replace(F.col("description"), F.lit("\n"), F.lit("\\n"))),
        F.concat(F.lit("LOCATION:"), F.coalesce("address", F.lit(""))),
        F.lit("END:VEVENT"),
        F.lit("END:VCALENDAR"),
    ]
    return rows.select("request_id", "business_id", F.concat_ws("\r\n", *lines).alias("ics"))


def ics_request_id(ics: Column) -> Column:
    """The request id carried in a document's UID line."""
    return F.regexp_extract(ics, rf"UID:([0-9]+)@{ICS_UID_DOMAIN}", 1).cast("bigint")

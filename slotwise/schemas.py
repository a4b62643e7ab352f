"""Declared schemas of the raw tables.

Readers always apply these instead of inferring, so a file with a drifted
column fails loudly rather than changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STR = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
BOOL = T.BooleanType()
TS = T.TimestampType()
DATE = T.DateType()
MONEY = T.DecimalType(12, 2)

BUSINESSES = _struct(
    ("business_id", LONG),
    ("business_name", STR),
    ("whatsapp_number", STR),
    ("address", STR),
    ("timezone", STR),
    ("pending_hold_minutes", INT),
)

SERVICES = _struct(
    ("service_id", LONG),
    ("business_id", LONG),
    ("title", STR),
    ("category", STR),
    ("description", STR),
    ("duration_minutes", INT),
    ("price", MONEY),
    ("is_active", BOOL),
    ("sort_order", INT),
)

SEED_SERVICES = _struct(
    ("seed_id", LONG),
    ("seed_pos", INT),
    ("title", STR),
    ("price", MONEY),
    ("duration", STR),
    ("description", STR),
    ("category", STR),
    ("icon", STR),
    ("popular", BOOL),
    ("media", T.ArrayType(STR, True)),
)

REVIEWS = _struct(
    ("review_id", LONG),
    ("business_id", LONG),
    ("service_id", LONG),
    ("rating", INT),
    ("comment", STR),
    ("public_name", STR),
    ("admin_reply", STR),
    ("created_at", TS),
    ("status", STR),
    ("is_featured", BOOL),
)

SEED_REVIEWS = _struct(
    ("pos", INT),
    ("name", STR),
    ("meta", STR),
    ("time", STR),
    ("rating", INT),
    ("text", STR),
    ("owner_reply", STR),
)

BOOKINGS = _struct(
    ("booking_id", LONG),
    ("business_id", LONG),
    ("service_id", LONG),
    ("booking_date", DATE),
    ("slot_time", STR),
    ("duration_minutes", INT),
    ("status", STR),
    ("customer_name", STR),
    ("customer_phone", STR),
    ("customer_notes", STR),
    ("created_at", TS),
    ("updated_at", TS),
)

BOOKING_REQUESTS = _struct(
    ("request_id", LONG),
    ("session_id", LONG),
    ("client_id", LONG),
    ("business_id", LONG),
    ("service_id", LONG),
    ("booking_date", DATE),
    ("slot_time", STR),
    ("customer_name", STR),
    ("customer_phone", STR),
    ("customer_notes", STR),
    ("submitted_at", TS),
    ("finished_at", TS),
    ("ingested_at", TS),
)

SESSION_EVENTS = _struct(
    ("event_id", LONG),
    ("session_id", LONG),
    ("client_id", LONG),
    ("business_id", LONG),
    ("ts", TS),
    ("action", STR),
    ("arg", STR),
    ("ingested_at", TS),
)

AVAILABILITY_REQUESTS = _struct(
    ("session_id", LONG),
    ("request_seq", LONG),
    ("business_id", LONG),
    ("service_id", LONG),
    ("kind", STR),
    ("booking_date", DATE),
    ("issued_at", TS),
    ("responded_at", TS),
    ("failed", BOOL),
    ("slots", T.ArrayType(STR, True)),
    ("ingested_at", TS),
)

TABLES: dict[str, T.StructType] = {
    "businesses": BUSINESSES,
    "services": SERVICES,
    "seed_services": SEED_SERVICES,
    "reviews": REVIEWS,
    "seed_reviews": SEED_REVIEWS,
    "bookings": BOOKINGS,
    "booking_requests": BOOKING_REQUESTS,
    "session_events": SESSION_EVENTS,
    "availability_requests": AVAILABILITY_REQUESTS,
}

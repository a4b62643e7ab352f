"""slotwise: appointment-scheduling data jobs on Spark.

The library turns the raw tables of a booking platform that serves many
beauty and wellness businesses into the artefacts a booking page needs:
published service catalogs and review feeds, free start times, validated and
admitted bookings, confirmation messages, calendar entries and per-session
state, plus operational metrics over the interaction logs.

Every operator is a DataFrame-to-DataFrame function; the ``plans`` package
composes them into jobs that read a folder of Parquet tables, and the
``streaming`` package runs the log-driven jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"

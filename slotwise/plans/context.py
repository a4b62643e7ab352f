"""Shared intermediate results of the batch jobs over one data folder.

Each property is a lazy DataFrame built once per context from the raw
tables, so a job that needs the catalog, the validated requests or the
admission outcome composes the same plan the other jobs use.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators import availability, bookings, catalog, lookups, reviews, sessions
from slotwise.session import prepare, run_dir, shared_dir
from slotwise.sources import Tables, write_small_folders

# The instant at which published catalogs, free slots, feeds and exports are valued.
DEFAULT_AS_OF = dt.datetime(2024, 3, 12, 17, 0, 0, tzinfo=dt.timezone.utc)


class BookingData:
    """Raw tables of one folder plus the derived tables the jobs share."""

    def __init__(self, spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF):
        self.spark = prepare(spark)
        self.root = root
        self.as_of = as_of
        self.t = Tables(spark, root)

    def materialize(self, df: DataFrame) -> DataFrame:
        """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

        Used for intermediates that several branches of one job read, so the
        raw table behind them is scanned and shuffled once, and a lost
        executor does not force recomputing them from the raw tables.
        """
        shared_dir(self.spark)
        return df.checkpoint(eager=True)

    def publish(self, df: DataFrame, path: str, partition_cols: list[str]) -> DataFrame:
        """Write ``df`` under ``path`` partitioned by ``partition_cols``, the business first, and return the rows written.

        The rows are computed once, into a table of few files. That one is returned,
        since opening the many small folders again takes far longer than reading their rows.
        """
        rows = f"{run_dir(self.spark, 'published')}/rows"
        df.write.parquet(rows)
        published = self.spark.read.schema(df.schema).parquet(rows)
        write_small_folders(published, path, partition_cols)
        return published

    # catalog -------------------------------------------------------------
    @cached_property
    def catalog(self) -> DataFrame:
        return catalog.build_catalog(self.t.businesses, self.t.services, self.t.seed_services)

    @cached_property
    def stored_catalog(self) -> DataFrame:
        """The catalog, computed once for jobs that join it several times."""
        return self.materialize(self.catalog)

    @cached_property
    def active_services(self) -> DataFrame:
        return catalog.scan_services(self.t.services)

    # availability ----------------------------------------------------------
    @cached_property
    def calendar(self) -> DataFrame:
        return availability.booking_calendar(self.t.businesses, self.as_of)

    @cached_property
    def candidates(self) -> DataFrame:
        return availability.candidate_slots(self.t.businesses, self.as_of)

    @cached_property
    def current_bookings(self) -> DataFrame:
        return availability.current_bookings(self.t.bookings)

    @cached_property
    def blocking(self) -> DataFrame:
        return availability.blocking_bookings(self.current_bookings, self.t.businesses, self.as_of)

    @cached_property
    def free_slots(self) -> DataFrame:
        return availability.free_slots(self.catalog, self.candidates, self.blocking)

    # reviews ---------------------------------------------------------------
    @cached_property
    def approved(self) -> DataFrame:
        return reviews.scan_reviews(self.t.reviews)

    @cached_property
    def review_feed(self) -> DataFrame:
        return reviews.build_review_feed(
            self.t.businesses, self.t.reviews, self.t.services, self.t.seed_reviews, self.as_of
        )

    # booking requests --------------------------------------------------------
    @cached_property
    def requests(self) -> DataFrame:
        """Distinct requests, computed once: every step of the intake chain reads them."""
        return self.materialize(bookings.distinct_requests(self.t.booking_requests))

    @cached_property
    def validated(self) -> DataFrame:
        return bookings.validate_requests(self.requests)

    @cached_property
    def deduped(self) -> DataFrame:
        return self.materialize(bookings.dedupe_submissions(self.requests))

    @cached_property
    def accepted(self) -> DataFrame:
        return bookings.accepted_requests(self.requests, self.deduped)

    @cached_property
    def payloads(self) -> DataFrame:
        return bookings.booking_payloads(self.accepted)

    @cached_property
    def offered(self) -> DataFrame:
        return bookings.offered_selections(self.accepted, self.stored_catalog, self.t.businesses)

    @cached_property
    def resolved(self) -> DataFrame:
        return bookings.resolve_selection(self.offered)

    @cached_property
    def admission(self) -> DataFrame:
        cands = bookings.admission_candidates(self.offered, self.current_bookings, self.t.businesses)
        return bookings.admit_bookings(cands)

    @cached_property
    def outcomes(self) -> DataFrame:
        return self.materialize(bookings.request_outcomes(self.requests, self.deduped, self.admission))

    @cached_property
    def admitted(self) -> DataFrame:
        return self.outcomes.where("success").select("request_id")

    # interaction logs --------------------------------------------------------
    @cached_property
    def events(self) -> DataFrame:
        return sessions.distinct_events(self.t.session_events)

    @cached_property
    def annotated_events(self) -> DataFrame:
        return sessions.annotate_events(self.events, self.catalog, self.t.businesses)

    @cached_property
    def session_states(self) -> DataFrame:
        return sessions.session_state(self.events, self.catalog, self.t.businesses)

    @cached_property
    def lookups(self) -> DataFrame:
        return lookups.distinct_lookups(self.t.availability_requests)

    @cached_property
    def displayed(self) -> DataFrame:
        return lookups.displayed_slots(self.lookups, self.t.businesses)

"""Booking intake as a stream: every request's outcome, kept current whatever the arrival order.

A late request can take a slot from one admitted before, and a late submit can
turn its session's next one into a double submit. Two things keep the work of
a micro-batch down to what it can change:

* The streaming state holds each session's requests, so the double-submit
  guard runs over the touched sessions alone.
* Decided requests are logged by booking date. Only the dates for which the
  touched sessions booked are read back, to admit those days anew.

The log receives a new version of a request only when its outcome changed; the
version of the latest micro-batch counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise import schemas
from slotwise.functions.phones import mask_phone
from slotwise.functions.text import clean
from slotwise.operators import availability, bookings
from slotwise.operators.catalog import build_catalog
from slotwise.session import shared_dir
from slotwise.sources import read_stream, read_table
from slotwise.streaming.versioned import BATCH_COL, newest_versions, read_batches, write_batch

DAY = ["business_id", "booking_date"]
#: Outcomes of requests that the double-submit guard dropped.
NOT_KEPT = ["incomplete", "in_flight"]
LOG_SCHEMA = T.StructType([
    *(field for field in schemas.BOOKING_REQUESTS.fields if field.name != "booking_date"),
    T.StructField("status", T.StringType()),
    T.StructField("booking_date", T.DateType()),
])
CONTACT_SCHEMA = T.StructType([
    T.StructField("business_id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("contact", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("last_request_id", T.LongType()),
        T.StructField("last_submitted_at", T.TimestampType()),
    ])),
])
OUTCOME_COLUMNS = ["request_id", "business_id", "session_id", "status", "success", "code", "booking_id"]


class IntakeStream:
    """Outcomes, quarantine and bookings change log of one request stream, kept under ``work``."""

    def __init__(self, spark: SparkSession, root: str, source: str, work: str, max_files_per_trigger: int | None = None):
        self.source, self.work, self.max_files = source, work, max_files_per_trigger
        self.log_path, self.quarantine, self.bookings_log = f"{work}/requests", f"{work}/quarantine", f"{work}/bookings"
        self.businesses = read_table(spark, root, "businesses")
        services, seeds = read_table(spark, root, "services"), read_table(spark, root, "seed_services")
        # Every micro-batch joins both, so they are computed once per run.
        shared_dir(spark)
        self.catalog = build_catalog(self.businesses, services, seeds).checkpoint()
        self.current = availability.current_bookings(read_table(spark, root, "bookings")).checkpoint()

    def start(self, spark: SparkSession) -> None:
        """Decide all requests that arrived since the last run."""
        columns = F.struct(*(name for name in bookings.REQUEST_COLUMNS if name != "session_id"))
        stream = read_stream(spark, self.source, "booking_requests", self.max_files)
        per_session = stream.groupBy("session_id").agg(F.collect_set(columns).alias("requests"))
        query = (
            per_session.writeStream.outputMode("update").foreachBatch(self.decide)
            .option("checkpointLocation", f"{self.work}/checkpoint").trigger(availableNow=True).start()
        )
        query.awaitTermination()

    def logged(self, spark: SparkSession, dates: list, before: int) -> DataFrame:
        """Current versions of the requests for some dates, as of an earlier micro-batch; reads those dates only."""
        rows = read_batches(spark, self.log_path, LOG_SCHEMA, below=before)
        if rows is None:
            return spark.createDataFrame([], LOG_SCHEMA)
        return newest_versions(rows.where(F.col("booking_date").isin(dates)), ["request_id"], LOG_SCHEMA.fieldNames())

    def decide(self, batch: DataFrame, batch_id: int) -> None:
        """Decide the touched sessions' requests and those that share a business and date with them."""
        spark = batch.sparkSession
        own = batch.select("session_id", F.explode("requests").alias("r")).select("session_id", "r.*")
        own = bookings.distinct_requests(own).select(*bookings.REQUEST_COLUMNS).checkpoint()
        days = own.where(F.col("booking_date").isNotNull()).select(*DAY).distinct()
        dates = [row[0] for row in days.select("booking_date").distinct().collect()]
        before = self.logged(spark, dates, batch_id).join(days, DAY, "left_semi").checkpoint()
        others = before.join(own.select("session_id").distinct(), "session_id", "left_anti")

        guarded = bookings.dedupe_submissions(own).drop("session_id").unionByName(others.select(
            "request_id", (~F.col("status").isin(NOT_KEPT)).alias("kept"),
            F.when(F.col("status").isin(NOT_KEPT), F.col("status")).alias("reason"),
        )).checkpoint()
        requests = own.unionByName(others.drop("status"))
        offered = bookings.offered_selections(bookings.accepted_requests(requests, guarded), self.catalog, self.businesses)
        admission = bookings.admit_bookings(bookings.admission_candidates(offered, self.current, self.businesses))
        outcomes = bookings.request_outcomes(requests, guarded, admission).select("request_id", "status")

        was = before.select("request_id", F.col("status").alias("was"))
        changed = requests.join(outcomes, "request_id").join(was, "request_id", "left")
        changed = changed.where(~F.col("status").eqNullSafe(F.col("was"))).checkpoint()
        self.record_bookings(changed, batch_id)
        rejects = bookings.validate_requests(changed.where("was IS NULL")).where("NOT is_valid")
        write_batch(rejects, self.quarantine, batch_id)
        write_batch(changed.select(*LOG_SCHEMA.fieldNames()), self.log_path, batch_id, ["booking_date"])

    def record_bookings(self, changed: DataFrame, batch_id: int) -> None:
        """Log requests that became bookings as confirmed, and those that lost their slot again as cancelled."""
        def admitted(status: str) -> Column:
            return F.coalesce(F.col(status) == "admitted", F.lit(False))

        turned = changed.where(admitted("status") != admitted("was"))
        accepted = bookings.with_checks(turned)
        rows = bookings.stored_bookings(
            turned.select("request_id", F.lit("admitted").alias("status")), turned, bookings.booking_payloads(accepted),
            bookings.resolve_selection(bookings.offered_selections(accepted, self.catalog, self.businesses)),
        )
        now = turned.select(
            F.col("request_id").alias("booking_id"),
            F.when(admitted("status"), F.lit("confirmed")).otherwise(F.lit("cancelled")).alias("status"),
        )
        write_batch(rows.join(now, "booking_id").withColumn("updated_at", F.current_timestamp()), self.bookings_log, batch_id)

    def outcomes(self, spark: SparkSession) -> DataFrame:
        """The current outcome of every request."""
        rows = read_batches(spark, self.log_path, LOG_SCHEMA)
        if rows is None:
            rows = spark.createDataFrame([], LOG_SCHEMA).withColumn(BATCH_COL, F.lit(0))
        current = newest_versions(rows, ["request_id"], ["request_id", "business_id", "session_id", "status"])
        return bookings.outcome_details(current).select(*OUTCOME_COLUMNS)

    def contacts(self, spark: SparkSession) -> DataFrame:
        """Name and phone of each client's latest successful booking, upserted from the changed outcomes.

        The state holds each client's requests, so only clients whose outcomes changed are written.
        """
        out, client = f"{self.work}/contacts", ["business_id", "client_id"]
        if read_batches(spark, self.log_path, LOG_SCHEMA) is None:
            return spark.createDataFrame([], CONTACT_SCHEMA).select(*client, "contact.*")

        def upsert(batch: DataFrame, batch_id: int) -> None:
            versions = batch.select(*client, F.explode("requests").alias("r")).select(*client, "r.*")
            names = [*client, "request_id", "status", "customer_name", "customer_phone", "submitted_at"]
            requests = newest_versions(versions, [*client, "request_id"], names)
            value = F.struct(
                clean("customer_name").alias("name"), mask_phone("customer_phone").alias("phone"),
                F.col("request_id").alias("last_request_id"), F.col("submitted_at").alias("last_submitted_at"),
            )
            latest = F.max_by(value, F.when(F.col("status") == "admitted", F.struct("submitted_at", "request_id")))
            write_batch(requests.groupBy(*client).agg(latest.alias("contact")), out, batch_id)

        stream = spark.readStream.schema(T.StructType([*LOG_SCHEMA.fields, T.StructField(BATCH_COL, T.LongType())]))
        columns = F.struct("request_id", BATCH_COL, "status", "customer_name", "customer_phone", "submitted_at")
        per_client = stream.parquet(self.log_path).groupBy(*client).agg(F.collect_set(columns).alias("requests"))
        query = (
            per_client.writeStream.outputMode("update").foreachBatch(upsert)
            .option("checkpointLocation", f"{self.work}/contacts-checkpoint").trigger(availableNow=True).start()
        )
        query.awaitTermination()
        current = newest_versions(read_batches(spark, out, CONTACT_SCHEMA), client, [*client, "contact"])
        return current.where("contact IS NOT NULL").select(*client, "contact.*")

"""Alerts raised from the change streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampType

from docketry.functions.dates import MICROS_PER_HOUR, floor_div
from docketry.models.staging import with_integer_year
from docketry.operators.joins import lookup_join, filter_to_batch_keys
from docketry.runtime import union_all
from docketry.schema import CURRENT, FILING_KEY, ORIGINAL, staged_types, build_schema
from docketry.storage.store import Store
from docketry.streaming.batches import BatchLog, start_streaming_job

VERSION_KEY = [*FILING_KEY, "form_version"]


class OrphanAlerts:
    """Maintains `open_alerts`: lines of unknown applications with no header within `within_hours`.

    An alert opens immediately and closes whenever a header within that time window arrives. A
    stream-stream join would require a watermark, which drops late headers and leaves the most
    recent lines unresolved.
    """

    def __init__(self, store: Store, raw_headers_df: DataFrame, within_hours: int = 24):
        self._store = store
        applications_df = raw_headers_df.select("application_number").distinct()
        self._known = store.keep("known_applications", applications_df)
        self._reach = within_hours * MICROS_PER_HOUR
        self._cover = BatchLog(
            store,
            "header_cover",
            build_schema(
                covered=StringType(),
                period=LongType(),
                start=LongType(),
                end=LongType(),
            ),
        )
        schema = build_schema(
            delivery_id=LongType(),
            row_id=LongType(),
            application_number=StringType(),
            updated_at=TimestampType(),
            batch_id=LongType(),
            moment=LongType(),
        )
        self.open_alerts = store.table("orphan_alerts", schema, "batch_id")

    def start(
        self, headers_df: DataFrame, lines_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start one query, with a single checkpoint, over the header and line delivery streams."""
        # Use epoch micros: Parquet has statistics for numbers but not Spark's default timestamps.
        columns = [
            *self.open_alerts.schema.names[:-1],
            F.unix_micros("updated_at").alias("moment"),
        ]
        combined_df = headers_df.select(
            *columns, F.lit(True).alias("is_header")
        ).unionByName(lines_df.select(*columns, F.lit(False).alias("is_header")))
        return start_streaming_job(
            self._store, "orphan_alerts", combined_df, self.handle, every
        )

    def handle(self, deliveries_df: DataFrame, micro_batch_id: int) -> None:
        """Open alerts for a micro-batch's orphan lines and close those matched by its headers."""
        self._cover.write(
            self._cover_of(deliveries_df.where("is_header")), micro_batch_id
        )
        lines_df = deliveries_df.where(~F.col("is_header"))
        known_df = filter_to_batch_keys(lines_df, self._known, ["application_number"])
        unknown_df = lookup_join(
            lines_df, known_df, ["application_number"], "left_anti"
        )
        unknown_df = self._store.keep("unknown_lines", unknown_df)
        opened_df = self._join_cover(
            unknown_df, self._cover_near(unknown_df), "left_anti"
        )
        new_intervals_df = self._cover.of(micro_batch_id)
        closed_df = self._join_cover(
            self._alerts_near(new_intervals_df), new_intervals_df, "left_semi"
        )
        updates_df = union_all(
            [opened_df.withColumn("is_open", F.lit(True)), closed_df]
        )
        updates_df = self._store.keep("decided_alerts", updates_df)
        keys_df = updates_df.select("delivery_id", "batch_id")
        self.open_alerts.replace_rows(keys_df, updates_df.where("is_open"))

    def _cover_near(self, lines_df: DataFrame) -> DataFrame:
        """Read the header intervals for these lines' applications, pushing down a time filter."""
        time_bucket = floor_div(F.col("moment"), self._reach).alias("period")
        keys_df = lines_df.select(
            F.col("application_number").alias("covered"), time_bucket
        )
        min_bucket, max_bucket = keys_df.agg(F.min("period"), F.max("period")).first()
        intervals_df = self._cover.read().where(
            F.col("period").between(min_bucket, max_bucket)
        )
        return filter_to_batch_keys(keys_df, intervals_df, keys_df.columns)

    def _alerts_near(self, intervals_df: DataFrame) -> DataFrame:
        """Read the open alerts in the time range of `intervals_df`, pushing down the filter."""
        start, end = intervals_df.agg(F.min("start"), F.max("end")).first()
        return self.open_alerts.read().where(F.col("moment").between(start, end))

    def _cover_of(self, headers_df: DataFrame) -> DataFrame:
        """Return the time intervals that headers cover, with a row per time bucket they overlap.

        The bucket width equals the match tolerance, so an application's headers in one bucket merge
        into one contiguous interval, and a line joins to three intervals regardless of header count.
        """
        event_time = F.col("moment")
        header_bucket = F.col("own_period")
        intervals_df = headers_df.groupBy(
            F.col("application_number").alias("covered"),
            floor_div(event_time, self._reach).alias("own_period"),
        ).agg(
            F.min(event_time - self._reach).alias("start"),
            F.max(event_time + self._reach).alias("end"),
        )
        return intervals_df.withColumn(
            "period", F.explode(F.sequence(header_bucket - 1, header_bucket + 1))
        )

    def _join_cover(
        self, lines_df: DataFrame, intervals_df: DataFrame, how: str
    ) -> DataFrame:
        event_time = F.col("moment")
        join_conditions = [
            F.col("application_number") == F.col("covered"),
            floor_div(event_time, self._reach) == F.col("period"),
            event_time.between(F.col("start"), F.col("end")),
        ]
        return lines_df.join(intervals_df, join_conditions, how)


class AmendmentAlerts:
    """Appends a filing to `alerts` once, when it first has both an original and a current version.

    Previously seen versions are tracked in a table, so the streaming query is stateless.
    """

    def __init__(self, store: Store, raw_headers_df: DataFrame):
        self._store = store
        versions_df = (
            _filter_versioned_headers(raw_headers_df).select(*VERSION_KEY).distinct()
        )
        self._stored_versions = store.keep("stored_versions", versions_df)
        schema = build_schema(
            application_number=StringType(),
            funding_year=IntegerType(),
            delivery_id=LongType(),
            batch_id=LongType(),
            updated_at=TimestampType(),
            completing_version=StringType(),
        )
        self.alerts = BatchLog(store, "amendment_alerts", schema)
        self._sightings = BatchLog(
            store, "version_sightings", build_schema(**staged_types(VERSION_KEY))
        )

    def start(
        self, deliveries_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of header deliveries, which must arrive in ID order."""
        return start_streaming_job(
            self._store, "amendment_alerts", deliveries_df, self.handle, every
        )

    def handle(self, deliveries_df: DataFrame, micro_batch_id: int) -> None:
        """Record a micro-batch's new versions and alert on filings that now have both versions."""
        version = F.col("form_version").alias("completing_version")
        delivery = F.struct("delivery_id", "batch_id", "updated_at", version)
        earliest_df = (
            _filter_versioned_headers(deliveries_df)
            .groupBy(*VERSION_KEY)
            .agg(F.min(delivery).alias("first"))
        )
        earliest_df = self._store.keep("first_deliveries", earliest_df)
        history_df = self._stored_versions.unionByName(
            self._sightings.before(micro_batch_id)
        )
        seen_df = self._store.keep(
            "versions_seen", filter_to_batch_keys(earliest_df, history_df, FILING_KEY)
        )
        new_versions_df = earliest_df.join(seen_df, VERSION_KEY, "left_anti")
        amended_df = (
            union_all([new_versions_df, seen_df])
            .groupBy(*FILING_KEY)
            .agg(F.count("*").alias("versions"), F.max("first").alias("completing"))
            .where("versions = 2 AND completing IS NOT NULL")
        )
        self.alerts.write(
            amended_df.select(*FILING_KEY, "completing.*"), micro_batch_id
        )
        self._sightings.write(new_versions_df, micro_batch_id)


def _filter_versioned_headers(headers_df: DataFrame) -> DataFrame:
    """Return the original and current headers that have a non-null filing key."""
    versioned_df = headers_df.where(F.col("form_version").isin(ORIGINAL, CURRENT))
    return with_integer_year(versioned_df).dropna(subset=FILING_KEY)

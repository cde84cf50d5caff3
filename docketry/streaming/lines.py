"""Jobs on the line change stream. None uses a watermark, as late changes must not be dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, TimestampType

from docketry.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_div,
    utc_date,
)
from docketry.models.staging import stage_lines
from docketry.operators.joins import join_on, filter_to_batch_keys, skew_join
from docketry.runtime import union_all
from docketry.schema import (
    FILING_KEY,
    LINE_COLUMNS,
    staged_types,
    string_types,
    build_schema,
)
from docketry.storage.store import Store
from docketry.streaming.batches import BatchLog, cached, start_streaming_job

HEADER_ATTRIBUTES = ("billed_entity_name", "billed_entity_state", "applicant_type")


class ChangeDeduplicator:
    """Appends each change to `changes` exactly once, however often or late it is redelivered.

    The output table serves as the deduplication state. Duplicates share the same `updated_at`,
    so each micro-batch reads only the row groups that overlap its date range.
    """

    def __init__(self, store: Store):
        self._store = store
        schema = build_schema(
            row_id=LongType(),
            updated_at=TimestampType(),
            **string_types(LINE_COLUMNS),
            day=DateType()
        )
        self.changes = BatchLog(store, "distinct_line_changes", schema)

    def start(
        self, deliveries_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of line deliveries, which may arrive in any order."""
        return start_streaming_job(
            self._store, "resent_filter", deliveries_df, self.handle, every
        )

    def handle(self, deliveries_df: DataFrame, micro_batch_id: int) -> None:
        """Deduplicate a micro-batch and append the changes not seen in earlier micro-batches."""
        day = utc_date("updated_at").alias("day")
        changes_df = deliveries_df.select("row_id", "updated_at", *LINE_COLUMNS, day)
        min_day, max_day = changes_df.agg(F.min("day"), F.max("day")).first()
        history_df = self.changes.before(micro_batch_id).where(
            F.col("day").between(min_day, max_day)
        )
        seen_df = filter_to_batch_keys(changes_df, history_df, ["row_id", "updated_at"])
        new_changes_df = join_on(
            changes_df.distinct(),
            seen_df,
            ["row_id", "updated_at"],
            "left_anti",
            null_safe=LINE_COLUMNS,
        )
        self.changes.write(new_changes_df, micro_batch_id)


class DailyActivity:
    """Maintains `totals`: line changes aggregated by event date and service category."""

    def __init__(self, store: Store, late_after_hours: int = 192):
        self._store = store
        self._late_after_hours = late_after_hours
        schema = build_schema(
            change_date=DateType(),
            service_category=StringType(),
            deliveries=LongType(),
            late_deliveries=LongType(),
            max_delay_seconds=LongType(),
            month=DateType(),
        )
        month = F.trunc("change_date", "month")
        self.totals = store.table("daily_activity", schema, "month", month)

    def start(
        self, deliveries_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of line deliveries. State is one row per day and category."""
        delay_micros = F.unix_micros("fetched_at") - F.unix_micros("updated_at")
        change_date = utc_date("updated_at").alias("change_date")
        totals_df = deliveries_df.groupBy(change_date, "service_category").agg(
            F.count("*").alias("deliveries"),
            F.count_if(delay_micros > self._late_after_hours * MICROS_PER_HOUR).alias(
                "late_deliveries"
            ),
            F.max(floor_div(delay_micros, MICROS_PER_SECOND)).alias(
                "max_delay_seconds"
            ),
        )
        return start_streaming_job(
            self._store, "daily_activity", totals_df, self.handle, every
        )

    def handle(self, changed_totals_df: DataFrame, micro_batch_id: int) -> None:
        """Upsert the totals that a micro-batch changed. They are cumulative values, not deltas."""
        updates_df = self._store.keep("changed_totals", changed_totals_df)
        self.totals.replace_rows(
            updates_df.select("change_date", "service_category"), updates_df
        )


class LineEnrichment:
    """Appends each line change to `matched` with its header's attributes, or to `unmatched`.

    Headers are snapshotted when the job is created, so a refresh cannot change them mid-stream.
    """

    def __init__(self, store: Store, staged_headers_df: DataFrame):
        self._store = store
        headers_df = staged_headers_df.select(*FILING_KEY, *HEADER_ATTRIBUTES)
        self._headers = store.keep(
            "line_headers", headers_df.withColumn("has_header", F.lit(True))
        )
        line_types = {
            "delivery_id": LongType(),
            "row_id": LongType(),
            "updated_at": TimestampType(),
            **staged_types(LINE_COLUMNS),
        }
        enriched_types = line_types | string_types(HEADER_ATTRIBUTES)
        self.matched = BatchLog(store, "matched_lines", build_schema(**enriched_types))
        self.unmatched = BatchLog(store, "unmatched_lines", build_schema(**line_types))

    def start(
        self, deliveries_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of line deliveries, which may arrive in any order."""
        return start_streaming_job(
            self._store, "line_enrichment", deliveries_df, self.handle, every
        )

    def handle(self, deliveries_df: DataFrame, micro_batch_id: int) -> None:
        """Join a micro-batch to its headers once, then write the matched and unmatched lines."""
        lines_df = stage_lines(deliveries_df)
        headers_df = filter_to_batch_keys(lines_df, self._headers, FILING_KEY)
        with cached(skew_join(lines_df, headers_df, FILING_KEY, "left")) as joined_df:
            self.matched.write(joined_df.where("has_header"), micro_batch_id)
            self.unmatched.write(
                joined_df.where(F.col("has_header").isNull()), micro_batch_id
            )

    def all_lines(self) -> DataFrame:
        """Return the union of both tables, with a boolean `matched` column."""
        matched_df = self.matched.read().withColumn("matched", F.lit(True))
        return union_all(
            [matched_df, self.unmatched.read().withColumn("matched", F.lit(False))]
        )

"""Streaming ingestion of service-line pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType

from docketry.functions.years import funding_year, meets_year_floor
from docketry.models.staging import stage_lines
from docketry.operators.joins import filter_to_batch_keys
from docketry.runtime import map_in_parallel, union_all
from docketry.schema import (
    DEFAULT_YEAR_FLOOR,
    LINES,
    PAGE_POSITION_TYPES,
    staged_types,
    string_types,
    build_schema,
)
from docketry.sources.pages import explode_records, with_records
from docketry.storage.store import Store
from docketry.streaming.batches import BatchLog, cached, start_streaming_job

STREAM_PAGE_KEY = ["resource_id", "page_offset"]


class PageIngest:
    """Appends the records of each page's first valid response to `lines`, exactly once.

    Failed responses and records without a year go to `dead_letters` and never fail the query.
    Ingested pages are tracked in a table because streaming state would grow without bound.
    """

    def __init__(self, store: Store, year_floor: int | None = DEFAULT_YEAR_FLOOR):
        self._store = store
        self._year_floor = year_floor
        self._taken = BatchLog(
            store,
            "ingested_pages",
            build_schema(
                resource_id=StringType(), page_offset=LongType(), response_id=LongType()
            ),
        )
        self.lines = BatchLog(
            store,
            "ingested_lines",
            build_schema(**PAGE_POSITION_TYPES, **staged_types(LINES.columns)),
        )
        self.dead_letters = BatchLog(
            store,
            "ingest_dead_letters",
            build_schema(
                reason=StringType(),
                **PAGE_POSITION_TYPES,
                response_id=LongType(),
                http_status=IntegerType(),
                body=StringType(),
            ),
        )

    def start(
        self, responses_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of responses, which must arrive in ID order."""
        line_responses_df = responses_df.where(F.col("dataset") == LINES.name)
        return start_streaming_job(
            self._store, "page_ingest", line_responses_df, self.handle, every
        )

    def handle(self, responses_df: DataFrame, micro_batch_id: int) -> None:
        """Parse a micro-batch once, then write its valid records and dead letters."""
        is_failed = F.col("records").isNull()
        parsed_df = with_records(
            responses_df, build_schema(**string_types(LINES.columns))
        )
        with cached(
            parsed_df.withColumn("body", F.when(is_failed, F.col("body")))
        ) as parsed_df:
            records_df = explode_records(
                self._take_new_pages(parsed_df.where(~is_failed), micro_batch_id)
            )
            has_year = funding_year().isNotNull()
            missing_year_df = records_df.where(~has_year).withColumns(
                {
                    "reason": F.lit("no_year"),
                    "body": F.to_json(F.struct(*LINES.columns)),
                }
            )
            failed_df = parsed_df.where(is_failed).withColumn(
                "reason", F.lit("failed_response")
            )
            outputs = {
                self.lines: stage_lines(
                    records_df.where(has_year & meets_year_floor(self._year_floor))
                ),
                self.dead_letters: union_all([failed_df, missing_year_df]),
            }
            map_in_parallel(
                self._store.spark,
                lambda sink: sink.write(outputs[sink], micro_batch_id),
                outputs,
            )

    def _take_new_pages(self, valid_df: DataFrame, micro_batch_id: int) -> DataFrame:
        """Record and return the first response for each page that has not been ingested yet."""
        earliest_df = valid_df.groupBy(*STREAM_PAGE_KEY).agg(
            F.min("response_id").alias("response_id")
        )
        ingested_df = filter_to_batch_keys(
            earliest_df, self._taken.before(micro_batch_id), STREAM_PAGE_KEY
        )
        self._taken.write(
            earliest_df.join(ingested_df, STREAM_PAGE_KEY, "left_anti"), micro_batch_id
        )
        return valid_df.join(self._taken.of(micro_batch_id), "response_id", "left_semi")

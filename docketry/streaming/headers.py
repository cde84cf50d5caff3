"""Incrementally maintain each application's preferred header from the header change stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docketry.changes.maintenance import apply_changes
from docketry.models.staging import stage_headers
from docketry.schema import HEADERS
from docketry.storage.store import Store
from docketry.streaming.batches import start_streaming_job


class HeaderStaging:
    """Merges each micro-batch into the store's raw headers and updates its `live_headers`.

    An update can lower the preferred header's rank or move it to another application, so the
    next-ranked header must be available. The raw table holds them all, so the query is stateless.
    """

    def __init__(self, store: Store):
        self._store = store

    def start(
        self, deliveries_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on header deliveries, bootstrapping from the raw headers if needed."""
        if not self._store.live_headers.is_complete():
            self._store.live_headers.replace(
                stage_headers(self._store.raw(HEADERS).read())
            )
        return start_streaming_job(
            self._store, "header_staging", deliveries_df, self.handle, every
        )

    def handle(self, deliveries_df: DataFrame, micro_batch_id: int) -> None:
        """Merge a micro-batch. The merge is idempotent, so `micro_batch_id` is unused."""
        apply_changes(self._store, {HEADERS: deliveries_df})

"""Ingest activity feed files incrementally, emitting each event exactly once despite late or duplicate arrivals."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripcast.schemas import SESSIONS
from tripcast.session import materialize
from tripcast.sources.inputs import Source, list_files, read_table
from tripcast.sources.tables import Table

_BATCHES_PER_DELIVERY = date.max.toordinal() + 1


@dataclass(frozen=True)
class FeedStore:
    """Deduplicated feed events stored under `path`, partitioned by delivery number and arrival date."""

    spark: SparkSession
    path: str

    def take_in(self, source: Source) -> int:
        """Ingest unseen events from new or modified files as the next delivery and return the latest delivery number.

        Duplicates of an event share the same `received_at`, so deduplication only scans the dates in those files.
        Files are marked as processed last: after a failure they are read again, without producing duplicates.
        """
        processed_files = Table(self.spark, f"{self.path}/files")
        files_df = list_files(self.spark, source, ["session_feed"])
        new_files_df = materialize(
            files_df.subtract(processed_files.read())
            if processed_files.exists()
            else files_df
        )
        if paths := [row.file_path for row in new_files_df.toLocalIterator()]:
            feed_df = read_table(self.spark, source, "session_feed", only_files=paths)
            incoming_df = feed_df.select(
                col("received_at").cast("date").alias("day"),
                "event_id",
                *SESSIONS.names,
            )
            events_df = incoming_df.distinct()
            delivery = self._events.last_number() + 1
            if self._events.exists():
                days = [
                    row.day
                    for row in incoming_df.select("day").distinct().toLocalIterator()
                ]
                events_df = events_df.join(
                    self.events().filter(col("day").isin(days)),
                    ["day", "event_id"],
                    "left_anti",
                )
            self._events.add(
                events_df.select(lit(delivery).alias("delivery"), "*").hint(
                    "rebalance", "day"
                ),
                delivery,
            )
            processed_files.add(new_files_df)
        return self._events.last_number()

    def events(self, after: int = -1) -> DataFrame:
        """Return events with a delivery number greater than `after` (all events by default)."""
        schema = f"delivery int, day date, event_id bigint, {SESSIONS.toDDL()}"
        return self._events.read_or_empty(schema).filter(col("delivery") > after)

    def pending_days(self, table: Table) -> Iterator[tuple[int, DataFrame]]:
        """Yield (batch ID, events) in ascending ID order for each delivery and day not yet merged into `table`."""
        last_batch_id = table.last_number()
        events_df = self.events(after=last_batch_id // _BATCHES_PER_DELIVERY - 1)
        for delivery, day in (
            events_df.select("delivery", "day")
            .distinct()
            .orderBy("delivery", "day")
            .toLocalIterator()
        ):
            if (
                batch_id := delivery * _BATCHES_PER_DELIVERY + day.toordinal()
            ) > last_batch_id:
                yield batch_id, events_df.filter(
                    (col("delivery") == delivery) & (col("day") == day)
                )

    @property
    def _events(self) -> Table:
        return Table(
            self.spark, f"{self.path}/events", partition_by=["delivery", "day"]
        )

"""Streaming jobs that commit each micro-batch to an output directory exactly once."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.operators.ordering import RANGE_COLUMN, RangePartitionedOrder
from ledgerwatch.schema import Table
from ledgerwatch.sources.files import Location
from ledgerwatch.sources.output import OptionsChangedError, Output, TableWrite
from ledgerwatch.sources.tables import digest, read_table, table_path

DEFAULT_DELIVERIES = 3
BATCH_BYTES = 64 << 30

# Spark would otherwise ignore files that are a week older than the newest.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that reads rows of `feed` and publishes each micro-batch to `output`.

    Spark's checkpoint gives a retried micro-batch the same rows and batch ID, and the output
    commits each batch ID only once. Together they make the job safe to stop at any time.

    Attributes:
        writes: builds the table writes for a micro-batch from its DataFrame and batch name.
        aggregate: a stateful aggregation applied to the stream first. `writes` then receives the
            result rows that the micro-batch updated.
        ordered: whether rows must arrive in key order.
        options: a description of the settings that affect the results.
        batch_bytes: the approximate maximum size of a micro-batch during a replay.
        breaks: keys at which an ordered replay must end a micro-batch.
    """

    name: str
    feed: Table
    output: Output
    writes: Callable[[DataFrame, str], Sequence[TableWrite]]
    aggregate: Callable[[DataFrame], DataFrame] | None = None
    ordered: bool = True
    options: str = ""
    batch_bytes: int = BATCH_BYTES
    breaks: Sequence[int] = ()

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query on any streaming source. Without a trigger, stop once caught up."""
        updates = self.aggregate(stream) if self.aggregate else stream
        return (
            updates.writeStream.outputMode("update")
            .option("checkpointLocation", str(self._location("checkpoint")))
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self._publish)
            .start()
        )

    def watch(self, source_dir: str, **trigger) -> StreamingQuery:
        """Stream the Parquet files that arrive in a directory or its subdirectories."""
        return self.start(self._files(source_dir), **trigger)

    def replay(
        self,
        input_dir: str,
        target_batches: int = DEFAULT_DELIVERIES,
        delivery_id: str | None = None,
    ) -> None:
        """Replay a stored table as one streaming query, or resume an interrupted replay.

        Runs about `target_batches` micro-batches, or more if `batch_bytes` requires it. A table
        with multiple files is streamed in place unless the job needs ordered input. `delivery_id`
        identifies the table and defaults to a digest of its rows, so a replay can resume with a
        copy of the table.
        """
        spark = self.output.spark
        df = read_table(spark, input_dir, self.feed)
        table_location = Location(spark, table_path(input_dir, self.feed))
        num_batches = max(
            target_batches, math.ceil(table_location.size() / self.batch_bytes)
        )
        in_place = not self.ordered and len(df.inputFiles()) > 1
        manifest = self._begin_replay(
            delivery_id or digest(df), table_location if in_place else None
        )
        if (success_marker := self._location("replayed")).exists():
            return
        if manifest:
            source_location = Location(spark, manifest["path"])
            if source_location.describe_files() != manifest["files"]:
                raise ValueError(
                    f"the files of {source_location} changed during their replay"
                )
            bytes_per_trigger = math.ceil(source_location.size() / num_batches)
            self.start(
                self._files(str(source_location), maxBytesPerTrigger=bytes_per_trigger)
            ).awaitTermination()
        else:
            self._deliver_in_order(self._cut(df, num_batches))
        success_marker.create("")

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"{self.name} {batch_id:06d}"
        if self.aggregate and self.output.finished(batch_name):
            # Spark commits a micro-batch's state only after all of its rows have been consumed.
            batch_df.write.format("noop").mode("append").save()
        self.output.once(
            batch_name, lambda: self.writes(batch_df, batch_name), self.options
        )

    def _begin_replay(
        self, delivery_id: str, table_location: Location | None
    ) -> dict | None:
        """Create or validate the replay metadata. Return the file manifest if reading in place."""
        metadata_file = self._location("replay.json")
        if not metadata_file.exists():
            manifest = table_location and {
                "path": str(table_location),
                "files": table_location.describe_files(),
            }
            metadata = {"id": delivery_id, "options": self.options, "source": manifest}
            metadata_file.create(json.dumps(metadata))
        stored_metadata = json.loads(metadata_file.read_text())
        if stored_metadata["id"] != delivery_id:
            raise ValueError(
                f"{self.output.folder} holds a replay of other {self.feed.name}"
            )
        if stored_metadata["options"] != self.options:
            raise OptionsChangedError(
                f"the replay began with {stored_metadata['options']}, not {self.options}"
            )
        return stored_metadata["source"]

    def _cut(self, df: DataFrame, num_batches: int) -> Location:
        """Stage the rows as batches of ascending key ranges, each with any number of files."""
        pending_dir = self._location("waiting")
        if not pending_dir.exists():
            ordering = RangePartitionedOrder(df, [self.feed.key], ranges=num_batches)
            temp_dir = self._location(f"_{uuid.uuid4().hex}")
            if ordering.size:
                boundaries_crossed = (
                    (F.col(self.feed.key) > key).cast("int") for key in self.breaks
                )
                batched_df = ordering.rows.withColumn(
                    "delivery", sum(boundaries_crossed, F.col(RANGE_COLUMN))
                ).drop(RANGE_COLUMN)
                batched_df.write.partitionBy("delivery").parquet(str(temp_dir))
            else:
                df.write.parquet(str(temp_dir / "delivery=0"))
            temp_dir.move_to(pending_dir)
        return pending_dir

    def _deliver_in_order(self, pending_dir: Location) -> None:
        """Process staged batches one at a time, so order does not depend on file timestamps."""
        source_dir = self._location("inbox")
        source_dir.make_folder()
        query = self.watch(str(source_dir), processingTime="0 seconds")
        try:
            query.processAllAvailable()
            for batch_index in sorted(
                int(name.partition("=")[2]) for name in pending_dir.names()
            ):
                (pending_dir / f"delivery={batch_index}").move_to(
                    source_dir / f"{batch_index:05d}"
                )
                # The first call may return based on a file listing that started before the move.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()

    def _files(self, source_dir: str, **options) -> DataFrame:
        reader = self.output.spark.readStream.schema(self.feed.schema).options(
            **options
        )
        return reader.option("maxFileAge", _MAX_FILE_AGE).parquet(
            source_dir, recursiveFileLookup=True
        )

    def _location(self, name: str) -> Location:
        return Location(
            self.output.spark, f"{self.output.folder}/streams/{self.name}/{name}"
        )

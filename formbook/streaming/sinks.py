"""Streaming sinks that write to tables with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from formbook.sources.tables import Table

Transform = Callable[[DataFrame], DataFrame]


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, in as many micro-batches as needed, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def for_each_batch(
    stream_df: DataFrame, table: Table, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``process_batch`` with each micro-batch and its ID; a restart may replay a batch.

    The checkpoint is stored inside the table's directory, so the two are always deleted together.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{table.path}/_checkpoint"
    )
    return writer.foreachBatch(process_batch)


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the batch was already committed to the table, e.g. before a restart."""
    return table.notes().get("batch_id", -1) >= batch_id


def append_batch(
    table: Table, batch_df: DataFrame, batch_id: int, merge: Transform | None = None
) -> None:
    """Append a batch exactly once by committing its rows and batch ID atomically."""
    if not is_batch_committed(table, batch_id):
        table.append(batch_df, batch_id=batch_id)
    table.compact(merge)


def upsert_aggregate(
    stream_df: DataFrame,
    table: Table,
    aggregate: Transform,
    merge: Transform | None = None,
) -> DataStreamWriter:
    """Upsert an aggregate of the stream, at a cost that scales with batch size, not table size.

    ``aggregate`` transforms a batch into table rows. ``merge`` reduces any set of those rows to one
    per key, during compaction and on read; without it the table is append-only.
    """
    return for_each_batch(
        stream_df,
        table,
        lambda batch_df, batch_id: append_batch(
            table, aggregate(batch_df), batch_id, merge
        ),
    )

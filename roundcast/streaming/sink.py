"""Exactly-once streaming sink for revision tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roundcast.sources.revisions import RevisionTable


@dataclass(frozen=True)
class LiveTable:
    """A stored table and the streaming query that updates it."""

    table: RevisionTable
    query: StreamingQuery

    def result(self) -> DataFrame:
        """Await query termination, then read the table without internal ``_``-prefixed columns."""
        self.query.awaitTermination()
        df = self.table.read()
        return df.drop(*(name for name in df.columns if name.startswith("_")))


def start_revision_stream(
    changes_df: DataFrame,
    table: RevisionTable,
    interval: str | None = None,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> LiveTable:
    """Start a query that applies ``transform_batch`` and commits each batch as a table revision.

    The revision number is the batch ID, and the checkpoint is stored in the table's directory.
    Restarting on the same table therefore resumes the query, and a batch committed just before a
    stop is not committed twice. With an ``interval`` such as '30 seconds', the query runs until
    stopped. Otherwise it processes the available data and terminates.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_revision():
            table.commit(transform_batch(batch_df), batch_id)
        else:
            # Already committed, but the batch must still be evaluated to advance the state store.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        changes_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.path}/_stream")
        .trigger(**trigger)
        .foreachBatch(write_batch)
        .start()
    )
    return LiveTable(table, query)


def upsert(
    aggregates_df: DataFrame,
    path: str,
    key_columns: Sequence[str],
    interval: str | None = None,
) -> LiveTable:
    """Upsert the changed rows of a streaming aggregation by key, using `start_revision_stream`."""
    table = RevisionTable(
        aggregates_df.sparkSession, path, key_columns, aggregates_df.schema
    )
    return start_revision_stream(aggregates_df, table, interval)

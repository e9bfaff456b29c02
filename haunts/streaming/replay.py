"""Replay a stored feed through a streaming consumer, for backfills and test runs.

Every consumer in this package takes a streaming DataFrame and returns an unstarted writer.
In production, pass it the live source and configure the trigger as needed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from haunts.session import overriding, compute_task_count
from haunts.sources.feeds import arrival_batches
from haunts.sources.scratch import scratch_scope
from haunts.sources.tables import OutputFolder, Table

Consumer = Callable[..., DataStreamWriter]


def for_each_batch(
    stream: DataFrame, output: OutputFolder, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` per micro-batch and checkpoints in the output folder.

    Spark reruns the last batch after a restart, so ``handler`` must be idempotent. Scratch
    tables are removed at the end of each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(output.spark):
            handler(batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{output.path}/progress")


def replay(
    feeds: Sequence[DataFrame], output: OutputFolder, consumer: Consumer, batches: int
) -> None:
    """Stage ``feeds`` as batches of files in arrival order and process each batch to completion.

    ``consumer`` receives one stream per feed and restarts from its checkpoint for every batch.
    Feeds are identified by a content hash, so an interrupted replay resumes where it stopped. Any
    other feed is replayed in full, and consumers treat events they have already seen as duplicates.
    """
    spark = output.spark
    fingerprint_exprs = [
        "count(*)",
        "zeroifnull(sum(CAST(xxhash64(*) AS decimal(28))))",
    ]
    row_counts, hashes = zip(
        *(feed.selectExpr(*fingerprint_exprs).first() for feed in feeds)
    )

    def get_staging_table(feed_index: int, name: str) -> Table:
        return output.table(f"inbox/{feed_index}/{name}")

    staging_tables = [
        get_staging_table(i, f"feed{feed_hash}-in-{batches}")
        for i, feed_hash in enumerate(hashes)
    ]
    feed_batches = zip(*(arrival_batches(feed, batches) for feed in feeds))
    for batch_number, batch_dfs in enumerate(feed_batches, start=1):
        if batch_number < batches and all(
            table.has(batch_number) for table in staging_tables
        ):
            continue
        for table, events in zip(staging_tables, batch_dfs):
            table.append(events, batch_number)
        streams = [
            spark.readStream.schema(feed.schema).parquet(
                f"{get_staging_table(i, '*').versions_path}/*", recursiveFileLookup=True
            )
            for i, feed in enumerate(feeds)
        ]
        with overriding(
            spark,
            {
                "spark.sql.shuffle.partitions": compute_task_count(
                    spark, sum(row_counts)
                )
            },
        ):
            query = consumer(*streams).trigger(availableNow=True).start()
        query.awaitTermination()

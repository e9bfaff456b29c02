"""Batching and deduplication for feeds with at-least-once delivery."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haunts.functions.times import epoch_seconds
from haunts.sources.scratch import materialize
from haunts.sources.tables import OutputFolder, Table

DEFAULT_BATCHES = 3


def arrival_batches(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a stored feed into ``num_batches`` equal time ranges of ``received_at``, in order.

    Friendship changes have no arrival time, so they are split by ``changed_at``.
    """
    if num_batches < 1:
        raise ValueError("a feed needs at least one batch")
    time_col = "received_at" if "received_at" in feed.columns else "changed_at"
    seconds = F.floor(epoch_seconds(time_col)).cast("bigint")
    first, last = feed.select(
        F.zeroifnull(F.min(seconds)), F.zeroifnull(F.max(seconds))
    ).first()
    bounds = [
        first + (last + 1 - first) * i // num_batches for i in range(num_batches + 1)
    ]
    timestamps = [
        f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL '{bound}' SECOND" for bound in bounds
    ]
    return [
        feed.filter(f"{time_col} >= {start} AND {time_col} < {end}")
        for start, end in zip(timestamps, timestamps[1:])
    ]


class EventLog:
    """An append-only table, partitioned by ``received_day``, that stores each event exactly once.

    Duplicates of an event share its arrival time, so a batch is deduplicated only against the days
    it covers. Unlike streaming state, this needs no watermark and handles arbitrarily late data.
    """

    def __init__(
        self, output: OutputFolder, name: str, identity: Sequence[str] = ("event_id",)
    ):
        self.table = output.table(name, partition_by=["received_day"])
        self._identity = list(identity)

    def admit(self, events: DataFrame) -> None:
        """Append the ``events`` that are not yet in the log, as a single table version."""
        events = events.withColumn("received_day", F.to_date("received_at"))
        new_events = events.distinct()
        if self.table.exists():
            min_day, max_day = events.selectExpr(
                "min(received_day)", "max(received_day)"
            ).first()
            existing = self.table.read().filter(
                F.col("received_day").between(min_day, max_day)
            )
            new_events = new_events.join(existing, self._identity, "left_anti")
        self.table.append(new_events.select(*events.columns))

    def unapplied(self, target: Table) -> list[tuple[int, DataFrame]]:
        """Return the batch number and rows of each append not yet applied to ``target``."""
        return self.table.appended_after(target.last_batch())

    def feed(
        self,
        events: DataFrame,
        target: Table,
        apply_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Log ``events``, then call ``apply_batch`` on each batch not yet applied to ``target``.

        ``apply_batch`` must write ``target`` last, using the batch number it is given. It may be
        retried until that write commits.
        """
        self.admit(events)
        for batch, new_events in self.unapplied(target):
            apply_batch(new_events, batch)


def deduplicate_across_batches(
    seen: Table, df: DataFrame, batch: int, predicate: str = "true"
) -> DataFrame:
    """Return the distinct rows of ``df`` whose key is in no earlier batch; add them to ``seen``.

    Retrying a batch returns the same result. ``predicate`` is passed to ``Table.read``.
    """
    new_rows = df.distinct()
    if seen.exists():
        existing = seen.read(df.select(*seen.key), predicate).filter(
            F.col("batch") < batch
        )
        new_rows = new_rows.join(existing, seen.key, "left_anti")
    new_rows = materialize(new_rows.select(*df.columns))
    seen.merge(new_rows.withColumn("batch", F.lit(batch).cast("bigint")), batch)
    return new_rows

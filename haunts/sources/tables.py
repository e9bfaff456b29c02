"""Versioned, file-based output tables with atomic commits.

Every write goes to a new subfolder of ``_versions`` and is committed by creating its manifest.
Nothing is overwritten or deleted, so readers see the last committed version even if a job fails.
File readers skip names that begin with an underscore, so they cannot mix versions by accident.

A write with a batch number is idempotent: an already committed batch is skipped, which makes jobs
restartable. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haunts.operators.skew import join_aggregate, restrict
from haunts.sources import files
from haunts.sources.scratch import new_scratch_path, materialize

VERSION = "version"
MANIFEST = "_manifest.json"
MERGES_BEFORE_FOLDING = 16
REWRITE_SHARE = 0.1
BUCKET_COLUMN = "_bucket"
ROWS_PER_BUCKET_SETTING = "spark.haunts.rowsPerBucket"
DEFAULT_ROWS_PER_BUCKET = 50_000
MAX_BUCKETS = 1 << 16
# Full results are written once and are mostly ids, which the default codec compresses poorly.
PARQUET_CODEC = "zstd"


@dataclass(frozen=True)
class _Manifest:
    """A table's base versions (``plain``) and the delta versions (``merged``) that override them.

    ``buckets`` maps each version of a keyed table to its bucket count and non-empty bucket ids.
    """

    schema: dict
    file_format: str
    key: list[str]
    batch: int = -1
    plain: list[int] = field(default_factory=list)
    merged: list[int] = field(default_factory=list)
    buckets: dict[str, tuple[int, list[int]]] = field(default_factory=dict)

    def bucket(self, count: int) -> Column:
        """Hash the first key column into one of ``count`` buckets.

        Counts are powers of two, so a bucket id modulo a smaller count gives the id for that count.
        """
        key_field = StructType.fromJson(self.schema)[self.key[0]]
        return F.pmod(
            F.xxhash64(F.col(key_field.name).cast(key_field.dataType)), F.lit(count)
        )


class Table:
    """A versioned table stored at ``path``. Readers need only the path.

    ``key`` lists the columns that ``merge`` matches on. It need not be unique: with the key
    ``user_id``, merging rows for a user replaces all of that user's rows. A keyed table is
    bucketed by the first key column and sorted by the full key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.versions_path = f"{path}/_versions"
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.file_format = file_format

    def exists(self) -> bool:
        return self._manifest() is not None

    def last_batch(self) -> int:
        """Return the highest committed batch number, or -1 if there is none."""
        manifest = self._manifest()
        return manifest.batch if manifest else -1

    def columns(self) -> list[str]:
        return StructType.fromJson(self._current().schema).names

    def capacity(self) -> int:
        """Return the row capacity of a keyed table's largest version, using metadata only."""
        return (
            max(count for count, _ in self._current().buckets.values())
            * self._bucket_size()
        )

    def has(self, batch: int | None) -> bool:
        return batch is not None and batch <= self.last_batch()

    def read(self, keys: DataFrame | None = None, predicate: str = "true") -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes.

        If ``keys`` is given, only matching buckets are scanned and only matching rows returned.
        It must contain the first key column and may contain the others. ``predicate`` is a SQL
        filter on the key columns that enables file skipping; it must hold for all of ``keys``.
        """
        return self._rows(self._current(), keys, predicate)

    def read_for_join(self, keys: DataFrame) -> DataFrame:
        """Like ``read``, but avoid a redundant join when the caller joins on ``keys`` next.

        The result may include rows for other keys in the scanned buckets.
        """
        manifest = self._current()
        return self._rows(manifest, keys, exact=bool(manifest.merged))

    def current_folder(self) -> str:
        """Return the folder that contains exactly the current rows, for external readers."""
        manifest = self._current()
        if manifest.key or len(manifest.plain) != 1:
            raise ValueError(
                f"{self.path} is kept in parts; write its rows to another table first"
            )
        return self._folder(manifest.plain[0])

    def appended_after(self, version: int) -> list[tuple[int, DataFrame]]:
        """Return the version number and rows of each append after ``version``, oldest first."""
        manifest = self._manifest()
        newer_versions = [v for v in manifest.plain if v > version] if manifest else []
        return [(v, self._rows(replace(manifest, plain=[v]))) for v in newer_versions]

    def write(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the stored data."""
        if self.has(batch):
            return self.read()
        manifest = replace(self._blank(rows), batch=self.last_batch())
        return self._rows(self._commit(rows, manifest, "plain", batch))

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append ``rows`` to a table that has no key."""
        if self.key:
            raise ValueError("a table with a key takes new rows through merge")
        if not self.has(batch):
            self._commit(rows, self._manifest() or self._blank(rows), "plain", batch)

    def merge(
        self, rows: DataFrame, batch: int | None = None, clear: DataFrame | None = None
    ) -> None:
        """Upsert: delete stored rows whose key is in ``rows`` or ``clear``, then insert ``rows``.

        Only the delta is written, so the cost scales with the batch rather than the table.
        """
        if not self.key:
            raise ValueError("merging needs a table with a key")
        if self.has(batch):
            return
        delta = rows.withColumn("_kept", F.lit(True))
        if clear is not None:
            delta = delta.unionByName(clear.select(*self.key), allowMissingColumns=True)
        manifest = self._commit(
            delta, self._manifest() or self._blank(rows), "merged", batch
        )
        if len(manifest.merged) >= MERGES_BEFORE_FOLDING:
            self._fold(manifest)

    def _fold(self, manifest: _Manifest) -> None:
        """Compact the deltas into one, or rewrite the table if they are large relative to it."""
        base_bytes, delta_bytes = (
            sum(
                files.get_total_bytes(self.spark, self._folder(version))
                for version in versions
            )
            for versions in (manifest.plain, manifest.merged)
        )
        if delta_bytes >= REWRITE_SHARE * base_bytes:
            self.write(self._rows(manifest))
        else:
            changes = _get_latest_changes(
                self._scan(manifest, manifest.merged), manifest
            ).drop(VERSION)
            self._commit(changes, replace(manifest, merged=[]), "merged", None)

    def _blank(self, rows: DataFrame) -> _Manifest:
        return _Manifest(rows.schema.jsonValue(), self.file_format, self.key)

    def _bucket_size(self) -> int:
        return int(
            self.spark.conf.get(ROWS_PER_BUCKET_SETTING, str(DEFAULT_ROWS_PER_BUCKET))
        )

    def _folder(self, version: int) -> str:
        return f"{self.versions_path}/{VERSION}={version}"

    def _versions(self) -> list[int]:
        """Return all version numbers, newest first, including those of uncommitted writes."""
        prefix = f"{VERSION}="
        names = files.list_names(self.spark, self.versions_path)
        versions = (
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )
        return sorted(versions, reverse=True)

    def _manifest(self) -> _Manifest | None:
        for version in self._versions():
            text = files.read_text(self.spark, f"{self._folder(version)}/{MANIFEST}")
            if text is not None:
                return _Manifest(**json.loads(text))
        return None

    def _current(self) -> _Manifest:
        manifest = self._manifest()
        if manifest is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return manifest

    def _commit(
        self, rows: DataFrame, before: _Manifest, manifest_field: str, batch: int | None
    ) -> _Manifest:
        version = max(self._versions(), default=0) + 1
        folder = self._folder(version)
        buckets = {
            str(v): before.buckets.get(str(v)) for v in before.plain + before.merged
        }
        if before.key:
            buckets[str(version)] = self._save_in_buckets(rows, before, folder)
        else:
            options = (
                {"compression": PARQUET_CODEC}
                if before.file_format == "parquet"
                else {}
            )
            writer = rows.write.options(**options)
            writer.save(
                folder, before.file_format, partitionBy=self.partition_by or None
            )
        after = replace(
            before,
            batch=before.batch if batch is None else batch,
            buckets=buckets if before.key else {},
            **{manifest_field: [*getattr(before, manifest_field), version]},
        )
        files.create_text(self.spark, f"{folder}/{MANIFEST}", json.dumps(asdict(after)))
        return after

    def _save_in_buckets(
        self, rows: DataFrame, manifest: _Manifest, folder: str
    ) -> tuple[int, list[int]]:
        rows = materialize(rows)
        bucket_size = self._bucket_size()
        count = min(
            MAX_BUCKETS, 2 ** math.ceil(math.log2(max(1, rows.count() / bucket_size)))
        )
        bucketed_df = rows.withColumn(BUCKET_COLUMN, manifest.bucket(count)).hint(
            "rebalance", BUCKET_COLUMN
        )
        sorted_df = bucketed_df.sortWithinPartitions(BUCKET_COLUMN, *manifest.key)
        sorted_df.write.save(folder, manifest.file_format, partitionBy=BUCKET_COLUMN)
        name_parts = (
            name.partition("=") for name in files.list_names(self.spark, folder)
        )
        return count, [
            int(bucket) for column, _, bucket in name_parts if column == BUCKET_COLUMN
        ]

    def _scan(
        self,
        manifest: _Manifest,
        versions: list[int],
        bucket_ids: set[int] | None = None,
    ) -> DataFrame:
        """Read ``versions``, pruning a keyed table to ``bucket_ids`` (out of ``MAX_BUCKETS``)."""
        folders = (
            [] if manifest.key else [self._folder(version) for version in versions]
        )
        for version in versions if manifest.key else []:
            count, buckets = manifest.buckets[str(version)]
            if bucket_ids is not None:
                buckets = {bucket % count for bucket in bucket_ids}.intersection(
                    buckets
                )
            folders += [
                f"{self._folder(version)}/{BUCKET_COLUMN}={bucket}"
                for bucket in buckets
            ]
        schema = (
            StructType.fromJson(manifest.schema)
            .add("_kept", "boolean")
            .add(VERSION, "long")
        )
        rows = self.spark.read.load(
            folders, manifest.file_format, schema, basePath=self.versions_path
        )
        return rows.drop(BUCKET_COLUMN)

    def _rows(
        self,
        manifest: _Manifest,
        keys: DataFrame | None = None,
        predicate: str = "true",
        exact: bool = True,
    ) -> DataFrame:
        bucket_ids = None
        if keys is not None and any(
            count > 1 for count, _ in manifest.buckets.values()
        ):
            bucket_ids = {
                b
                for b, in keys.select(manifest.bucket(MAX_BUCKETS)).distinct().collect()
            }

        def scan(versions: list[int]) -> DataFrame:
            rows = self._scan(manifest, versions, bucket_ids)
            return (
                rows
                if keys is None or not exact
                else restrict(rows.filter(predicate), keys)
            )

        columns = StructType.fromJson(manifest.schema).names
        if not manifest.merged:
            return scan(manifest.plain).select(*columns)
        changes = scan(manifest.merged)
        rows = _get_latest_changes(changes, manifest).filter("_kept")
        if manifest.plain:
            changed_keys = changes.select(*manifest.key).distinct()
            rows = rows.unionByName(
                join_aggregate(
                    scan(manifest.plain), changed_keys, manifest.key, "left_anti"
                )
            )
        return rows.select(*columns)


def _get_latest_changes(changes: DataFrame, manifest: _Manifest) -> DataFrame:
    """Return the rows of each key's latest merge, including tombstones (null ``_kept``)."""
    if len(manifest.merged) == 1:
        return changes
    latest_versions = changes.groupBy(*manifest.key).agg(F.max(VERSION).alias(VERSION))
    return join_aggregate(
        changes, latest_versions, latest_versions.columns, "left_semi"
    )


class OutputFolder:
    """The root folder for one job's tables. Defaults to a new folder in the shared directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or new_scratch_path(spark, "output")

    def table(self, name: str, **options) -> Table:
        """Return the table ``name`` in this folder, passing ``options`` to ``Table``."""
        return Table(self.spark, f"{self.path}/{name}", **options)

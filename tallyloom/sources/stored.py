"""A merge-on-read Parquet table that batch deliveries and streams can update atomically.

An update writes only its own rows, to a new folder under ``data/``, and then publishes a small
manifest under ``commits/`` that lists the active folders. A failure before the commit leaves the
table unchanged. Reads resolve the current row for each key. Folders of similar size are compacted
periodically, which keeps write amplification low. A table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.sources import filesystem
from tallyloom.sources.schemas import Schema, to_ddl
from tallyloom.sources.tables import create_empty_table

_METADATA_COLUMNS = {"_version": "bigint", "_removed": "boolean"}
_FOLDERS_PER_MERGE = 8
_PAGE_ROWS = 4096
_VERSION_DIGITS = 10


@dataclass(frozen=True)
class Snapshot:
    """The complete table metadata at one commit, so earlier commits are never needed.

    ``folders`` maps each active folder to its size in bytes, oldest first.
    """

    schema: Schema
    keys: list[str]
    prefer: list[str]
    version: int = 0
    folders: dict[str, int] = field(default_factory=dict)
    deliveries: list[str] = field(default_factory=list)
    last_batch: int = -1

    def has(self, delivery: str | int) -> bool:
        """Return whether a delivery name or micro-batch ID has already been committed."""
        if isinstance(delivery, str):
            return delivery in self.deliveries
        return delivery <= self.last_batch


class StoredTable:
    """A handle to the table at ``path``, which may not exist yet.

    With ``keys`` the table has one row per key, using null-safe equality. The last write wins,
    unless ``prefer`` is set: rows are then ranked by its first column descending and the others
    ascending, nulls last. The first commit records both settings, so readers can omit them.
    Files are sorted by the first column, so a filter on it skips most Parquet pages. ``index``
    defines hidden integer columns to sort by instead, as Spark can't skip pages by a
    ``timestamp_ntz``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        prefer: Sequence[str] = (),
        index: Mapping[str, Column] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._commits = f"{self.path}/commits"
        self._keys = list(keys)
        self._prefer = list(prefer)
        self._index = dict(index or {})

    def snapshot(self, template_df: DataFrame | None = None) -> Snapshot:
        """Return the latest snapshot, validating its schema against ``template_df`` if given.

        If the table doesn't exist, return an empty snapshot with that schema, or raise without one.
        """
        latest_commit = filesystem.get_max_name(self.spark, self._commits, "*.json")
        if latest_commit is None:
            if template_df is None:
                raise FileNotFoundError(f"no table has been stored at {self.path}")
            return Snapshot(dict(template_df.dtypes), self._keys, self._prefer)
        commit_json = filesystem.read_small_file(
            self.spark, f"{self._commits}/{latest_commit}"
        )
        snapshot = Snapshot(**json.loads(commit_json))
        if template_df is not None and snapshot.schema != dict(template_df.dtypes):
            raise ValueError(
                f"{self.path} has columns {snapshot.schema}, not {dict(template_df.dtypes)}"
            )
        return snapshot

    def read(
        self,
        base: Snapshot | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the table at ``base`` or the latest snapshot. Later commits don't affect the result.

        ``key_filter`` is applied before deduplication, so it may reference only the key columns
        and index columns derived from them.
        """
        base = base or self.snapshot()
        df = self._scan(base, list(base.folders))
        df = df.transform(key_filter) if key_filter else df
        current_df = _get_latest_records(base, df) if len(base.folders) > 1 else df
        return current_df.filter(~F.col("_removed")).drop(
            *_METADATA_COLUMNS, *self._index
        )

    def append(
        self,
        df: DataFrame,
        *,
        removed: DataFrame | None = None,
        delivery: str | int | None = None,
        base: Snapshot | None = None,
        balanced: bool = False,
    ) -> None:
        """Append ``df`` (an upsert on keyed tables) and delete the keys in ``removed``, atomically.

        Keys must be unique within an update unless the table has ``prefer`` columns. To make the
        write idempotent, pass a name or micro-batch ID as ``delivery``: it is skipped if already
        committed. Pass the ``base`` snapshot from which the rows were derived, if any. Set
        ``balanced`` to skip rebalancing when a shuffle has just partitioned the rows evenly.
        """
        base = base or self.snapshot(df)
        if delivery is not None and base.has(delivery):
            return
        snapshot = replace(base, version=base.version + 1)
        if isinstance(delivery, str):
            snapshot = replace(snapshot, deliveries=[*base.deliveries, delivery])
        elif delivery is not None:
            snapshot = replace(snapshot, last_batch=delivery)

        changes_df = df.withColumn("_removed", F.lit(False))
        if removed is not None:
            changes_df = changes_df.unionByName(
                removed.withColumn("_removed", F.lit(True)), True
            )
        changes_df = changes_df.withColumn(
            "_version", F.lit(snapshot.version).cast("bigint")
        )
        new_folders = self._write(
            snapshot,
            (
                _get_latest_records(snapshot, changes_df)
                if snapshot.prefer
                else changes_df
            ),
            balanced,
        )
        snapshot = replace(
            snapshot, folders=self._merge_due(snapshot, base.folders | new_folders)
        )

        if filesystem.get_max_name(self.spark, self._commits, "*.json") not in (
            None,
            _name(base),
        ):
            raise RuntimeError(
                f"another writer changed {self.path}; run this update again"
            )
        commit_json = json.dumps(asdict(snapshot))
        filesystem.publish_small_file(
            self.spark, self._commits, _name(snapshot), commit_json
        )

    def superseded_paths(self) -> list[str]:
        """List the folders and commits that are no longer needed, for a retention job to expire."""
        latest = self.snapshot()
        active_paths = {*latest.folders, f"commits/{_name(latest)}"}
        return [
            f"{self.path}/{subdir}/{name}"
            for subdir in ("data", "commits")
            for name in filesystem.list_names(
                self.spark, f"{self.path}/{subdir}", "[0-9]*"
            )
            if int(name[:_VERSION_DIGITS]) <= latest.version
            and f"{subdir}/{name}" not in active_paths
        ]

    def _scan(self, snapshot: Snapshot, folders: list[str]) -> DataFrame:
        schema = {
            **snapshot.schema,
            **_METADATA_COLUMNS,
            **dict.fromkeys(self._index, "bigint"),
        }
        if not folders:
            return create_empty_table(self.spark, schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.schema(to_ddl(schema)).parquet(*paths)

    def _write(
        self, snapshot: Snapshot, df: DataFrame, balanced: bool = False
    ) -> dict[str, int]:
        folder = f"data/{snapshot.version:0{_VERSION_DIGITS}}-{uuid.uuid4().hex}"
        df = df.select(*snapshot.schema, *_METADATA_COLUMNS)
        # Rebalancing evens out file sizes by coalescing small partitions and splitting large ones.
        balanced_df = df if balanced else df.hint("rebalance")
        indexed_df = balanced_df.withColumns(
            {name: expr.cast("bigint") for name, expr in self._index.items()}
        )
        writer = indexed_df.sortWithinPartitions(
            *self._index, balanced_df.columns[0]
        ).write
        writer.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(
            f"{self.path}/{folder}"
        )
        return {folder: filesystem.get_size_bytes(self.spark, f"{self.path}/{folder}")}

    def _merge_due(self, snapshot: Snapshot, folders: dict[str, int]) -> dict[str, int]:
        """Compact the newest folders once enough have accumulated, and return the active folders.

        Selection stops at the first folder more than twice the size of all newer ones combined.
        """
        retained = dict(folders)
        candidates = []
        candidate_bytes = 0
        for folder in reversed(folders):
            if candidates and folders[folder] > 2 * candidate_bytes:
                break
            candidates.append(folder)
            candidate_bytes += retained.pop(folder)
        if len(candidates) < _FOLDERS_PER_MERGE:
            return folders
        compacted_df = _get_latest_records(snapshot, self._scan(snapshot, candidates))
        # Tombstones must be kept for as long as an older folder may contain their keys.
        return retained | self._write(
            snapshot,
            compacted_df if retained else compacted_df.filter(~F.col("_removed")),
        )


def _name(snapshot: Snapshot) -> str:
    return f"{snapshot.version:0{_VERSION_DIGITS}}.json"


def _get_latest_records(snapshot: Snapshot, df: DataFrame) -> DataFrame:
    if not snapshot.keys:
        return df
    desc_column, *asc_columns = snapshot.prefer or ["_version"]
    sort_order = F.desc_nulls_last(desc_column), *map(F.asc_nulls_last, asc_columns)
    row_number = F.row_number().over(
        Window.partitionBy(*snapshot.keys).orderBy(*sort_order)
    )
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )

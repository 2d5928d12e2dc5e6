"""A table backed by plain Parquet folders that supports upserts and deletes by key."""

import json
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardline.session import (
    UNSORTED_WRITE_SETTINGS,
    session_settings,
    shuffle_partitions,
)
from wardline.sources.filesystem import (
    list_folder,
    get_fs_and_path,
    move,
    read_text_file,
    write_text_file,
)
from wardline.sources.sizes import collect_metadata, create_metadata_df

DELETED_COLUMN = "is_deleted"
COMMIT_MARKER = "_COMMITTED"
PARTITION_COLUMN = "table_part"
VERSION_FOLDER_PATTERN = re.compile(r"\d{8}-(snapshot|changes)")


@dataclass(frozen=True)
class _CommitMetadata:
    """Table state stored in a commit marker, including the active partitions of each snapshot."""

    schema: dict
    parts: int
    snapshots: dict[str, list[int]]
    changes: list[str]
    # SQL hash function used for partitioning. The default applies to commit markers that omit this field.
    part_hash: str = "xxhash64"


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table made up of snapshots and subsequent change sets.

    Each write goes to a new version folder and becomes visible only once its commit marker exists, so
    readers never see partial writes and an interrupted job can be rerun. Null is a valid key value.

    Rows are hash-partitioned by ``cluster_by``, a subset of the key columns (all of them by default).
    The partition count is the session's shuffle partition count when the table was last replaced. An
    update writes only the changed rows. After ``max_change_sets`` updates, compaction rewrites only
    the affected partitions.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str]
    cluster_by: Sequence[str] = ()
    max_change_sets: int = 32
    _own_versions: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._state() is not None

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If ``near`` is given, prune snapshot partitions that none of its rows hash to.

        The result is isolated from later writes until the second snapshot after this call.
        """
        state = self._state()
        if state is None:
            raise FileNotFoundError(f"No table has been committed at {self.folder}.")
        return self._read(
            state,
            set(range(state.parts)) if near is None else self._parts_of(near, state),
        )

    def replace(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite the table with ``df``.

        Set ``clustered`` to skip rebalancing when ``df`` was last shuffled by ``cluster_by``, for example
        by a window. Setting it incorrectly produces many small files but does not affect correctness.
        """
        state = _CommitMetadata(
            df.schema.jsonValue(),
            shuffle_partitions(self.spark),
            {},
            [],
            part_hash="hash",
        )
        self._write_snapshot(df, state, clustered)

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same key. Keys must be unique within ``df``."""
        self.apply(df.withColumn(DELETED_COLUMN, F.lit(False)))

    def apply(self, changes: DataFrame) -> None:
        """Apply changes like :meth:`upsert`, but delete the keys of rows where ``is_deleted`` is true.

        New columns are null for existing rows. A missing column or changed type raises ValueError.
        """
        state = self._state()
        if state is None:
            self.replace(changes.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN))
            return
        version = self._next_version("changes")
        schema = _merge_schemas(state.schema, changes.drop(DELETED_COLUMN).schema)
        state = replace(state, schema=schema, changes=[*state.changes, version])
        changes.withColumn("_version", F.lit(len(state.changes))).write.parquet(
            f"{self.folder}/{version}"
        )
        self._commit(version, state)
        if len(state.changes) >= self.max_change_sets:
            affected_ids = self._parts_of(self._changes(state), state)
            retained_snapshots = {
                snapshot: retained_ids
                for snapshot, partition_ids in state.snapshots.items()
                if (retained_ids := sorted(set(partition_ids) - affected_ids))
            }
            self._write_snapshot(
                self._read(state, affected_ids),
                replace(state, snapshots=retained_snapshots, changes=[]),
            )

    def superseded_folders(self) -> list[str]:
        """Return the version folders with no active data, which a retention policy may delete."""
        return [f"{self.folder}/{version}" for version in self._superseded()]

    def _part(self, state: _CommitMetadata) -> Column:
        schema = StructType.fromJson(state.schema)
        columns = [
            F.col(name).cast(schema[name].dataType)
            for name in self.cluster_by or self.key
        ]
        return F.pmod(F.call_function(state.part_hash, *columns), F.lit(state.parts))

    def _parts_of(self, df: DataFrame, state: _CommitMetadata) -> set[int]:
        return {
            partition_id
            for (partition_id,) in collect_metadata(
                df.select(self._part(state)).distinct(), state.parts
            )
        }

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        paths = [f"{self.folder}/{name}" for name in folders]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_metadata_df(self.spark, [], schema)
        )

    def _changes(self, state: _CommitMetadata) -> DataFrame:
        change_schema = (
            StructType.fromJson(state.schema)
            .add(DELETED_COLUMN, "boolean")
            .add("_version", "integer")
        )
        return self._scan(state.changes, change_schema)

    def _read(self, state: _CommitMetadata, partition_ids: set[int]) -> DataFrame:
        folders = [
            f"{version}/{PARTITION_COLUMN}={partition_id}"
            for version, active_ids in state.snapshots.items()
            for partition_id in partition_ids.intersection(active_ids)
        ]
        snapshot = self._scan(folders, StructType.fromJson(state.schema))
        if not state.changes:
            return snapshot
        changes = self._changes(state)
        unchanged = snapshot.join(
            changes,
            [snapshot[name].eqNullSafe(changes[name]) for name in self.key],
            "left_anti",
        )
        if len(state.changes) > 1:
            version_window = Window.partitionBy(*self.key).orderBy(F.desc("_version"))
            changes = changes.withColumn(
                "_age", F.row_number().over(version_window)
            ).filter("_age = 1")
        return (
            changes.filter(~F.col(DELETED_COLUMN))
            .drop(DELETED_COLUMN, "_version", "_age")
            .union(unchanged)
        )

    def _write_snapshot(
        self, df: DataFrame, state: _CommitMetadata, clustered: bool = False
    ) -> None:
        version = self._next_version("snapshot")
        path = f"{self.folder}/{version}"
        df = df.withColumn(PARTITION_COLUMN, self._part(state))
        if not clustered:
            # Rebalance to limit the files per partition while splitting large partitions across tasks.
            df = df.hint("rebalance", PARTITION_COLUMN)
        with session_settings(df.sparkSession, UNSORTED_WRITE_SETTINGS):
            df.write.partitionBy(PARTITION_COLUMN).parquet(path)
        partition_ids = [
            int(entry.name.removeprefix(f"{PARTITION_COLUMN}="))
            for entry in list_folder(self.spark, path)
        ]
        self._clear_own_versions()
        self._commit(
            version,
            replace(state, snapshots=state.snapshots | {version: partition_ids}),
        )

    def _next_version(self, kind: str) -> str:
        return f"{max([int(version[:8]) for version in self._versions()], default=0) + 1:08d}-{kind}"

    def _commit(self, version: str, state: _CommitMetadata) -> None:
        marker_path = f"{self.folder}/{version}/{COMMIT_MARKER}"
        write_text_file(self.spark, f"{marker_path}.draft", json.dumps(asdict(state)))
        move(self.spark, f"{marker_path}.draft", marker_path)
        self._own_versions.add(version)

    def _clear_own_versions(self) -> None:
        """Delete version folders written by this instance and superseded by an earlier snapshot."""
        for version in self._own_versions.intersection(self._superseded()):
            fs, hadoop_path = get_fs_and_path(self.spark, f"{self.folder}/{version}")
            fs.delete(hadoop_path, True)
            self._own_versions.remove(version)

    def _superseded(self) -> list[str]:
        state = self._state()
        active_versions = {*state.snapshots, *state.changes} if state else set()
        return [
            version
            for version in self._versions()
            if version not in active_versions
            and version < max(active_versions, default="")
        ]

    def _versions(self) -> list[str]:
        return [
            entry.name
            for entry in list_folder(self.spark, self.folder)
            if VERSION_FOLDER_PATTERN.fullmatch(entry.name)
        ]

    def _state(self) -> _CommitMetadata | None:
        for version in reversed(self._versions()):
            if marker_json := read_text_file(
                self.spark, f"{self.folder}/{version}/{COMMIT_MARKER}"
            ):
                return _CommitMetadata(**json.loads(marker_json))
        return None


def _merge_schemas(stored_schema: dict, incoming_schema: StructType) -> dict:
    """Validate the incoming schema and return the stored schema with any new columns appended."""
    schema = StructType.fromJson(stored_schema)
    incoming_types = {
        column.name: column.dataType.simpleString() for column in incoming_schema
    }
    for column in schema:
        if incoming_types.get(column.name) != column.dataType.simpleString():
            raise ValueError(
                f"The changes need the column {column.simpleString()}, not {incoming_types.get(column.name)}."
            )
    return StructType(
        [
            *schema,
            *(column for column in incoming_schema if column.name not in schema.names),
        ]
    ).jsonValue()

"""A job's output directory, with atomic commits across multiple Parquet tables.

    <output>/<table>/<part>/[<partition>/]...parquet    immutable data files, never deleted
    <output>/_commits/00000001.json                     the parts committed by one named step

A step replaces a table, appends to it, or overwrites some of its partitions. Each table version is
therefore a list of directories that a single Parquet scan can read. Readers rely only on the commit
log, so they never see partial output from an interrupted step, and reruns skip committed steps.
Only one application may write to an output directory at a time.
"""

from __future__ import annotations

import json
import logging
import threading
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.session import run_in_parallel
from ledgerwatch.sources.files import Location
from ledgerwatch.sources.layouts import PartitionLayout
from ledgerwatch.sources.staging import output_folder, staging_scope, write_measured

log = logging.getLogger(__name__)

REPLACE = "replace"
APPEND = "append"
OVERWRITE = "overwrite"


class OptionsChangedError(ValueError):
    """Raised when a committed step is rerun with different options."""


class TableWrite(NamedTuple):
    """A pending write to a table.

    `layout` defaults to the table's current layout, which only a replace may change. An overwrite
    replaces the entire contents of `partitions`, and all of its rows must belong to them. An append
    with contiguous IDs sets `after_id` to the ID preceding its first row, so the next append does
    not have to scan for the maximum.
    """

    table: str
    mode: str
    rows: DataFrame
    layout: PartitionLayout | None = None
    partitions: Collection[str] = ()
    after_id: int | None = None


@dataclass(frozen=True)
class TablePart:
    """A committed `TableWrite`, stored in `folder` relative to the output directory.

    It contains the directories in `partitions` and supersedes those listed in `overwrites` in all
    earlier parts.
    """

    folder: str
    mode: str
    schema: str
    rows: int
    last_id: int | None
    layout: PartitionLayout | None
    partitions: Sequence[str]
    overwrites: Sequence[str]


class BaseSnapshot(NamedTuple):
    """A ledger's base input directory and the file stats originally recorded for each table."""

    folder: str
    files: Mapping[str, str]


@dataclass(frozen=True)
class Commit:
    """A commit log entry: a step's options, the part it wrote per table, and its base snapshot."""

    step: str
    options: str
    parts: Mapping[str, TablePart]
    opening: BaseSnapshot | None


CommitListener = Callable[[SparkSession, Commit], None]

_listeners: WeakKeyDictionary[SparkSession, dict[str, tuple[str, CommitListener]]] = (
    WeakKeyDictionary()
)


class Output:
    """A snapshot of an output directory when opened, plus this instance's subsequent commits."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = output_folder(spark, folder)
        self.commit_log = Location(spark, f"{self.folder}/_commits")
        self._lock = threading.Lock()
        commit_files = (self.commit_log / name for name in self.commit_log.names())
        self.commits = [
            _parse_commit(commit_file.read_text()) for commit_file in commit_files
        ]

    def once(
        self,
        step: str,
        build_writes: Callable[[], Sequence[TableWrite]],
        options: str = "",
    ) -> str:
        """Commit the result of `build_writes` unless the step is already committed. Return `step`.

        Each table is written to a new directory, then a single commit file makes them all visible.
        `options` records the settings that affect the output, so a rerun with different settings
        fails instead of being silently skipped.
        """
        if self.finished(step, options):
            log.info("skipping %s: published already", step)
            return step
        start_version = len(self.commits)
        base_snapshot = self.opening()
        with staging_scope():
            writes = build_writes()
            written_parts = run_in_parallel(
                self.spark, [partial(self._write, write) for write in writes]
            )
        parts = {write.table: part for write, part in zip(writes, written_parts)}
        commit = Commit(step, options, parts, base_snapshot)
        with self._lock:
            if any(
                parts.keys() & other.parts.keys()
                for other in self.commits[start_version:]
            ):
                raise RuntimeError(
                    f"another step changed the tables of {step} while it ran"
                )
            commit_file = self.commit_log / f"{len(self.commits) + 1:08d}.json"
            commit_file.create(json.dumps(asdict(commit), indent=1))
            self.commits.append(commit)
        log.info(
            "published %s: %s",
            step,
            {table: part.rows for table, part in parts.items()},
        )
        self._announce(commit)
        return step

    def publish(
        self, job_name: str, build_writes: Callable[[], Sequence[TableWrite]]
    ) -> str:
        """Like `once`, but generate a new step name on each call. Use for idempotent work."""
        return self.once(f"{job_name} {len(self.commits) + 1}", build_writes)

    def listen(self, name: str, listener: CommitListener) -> None:
        """Register a listener to run after each commit this application makes to the directory.

        It receives this instance's session and replaces any same-named listener in that session.
        """
        _listeners.setdefault(self.spark, {})[name] = str(self.commit_log), listener

    def opening(self) -> BaseSnapshot | None:
        """Return the base ledger snapshot that this directory depends on, if any."""
        return self.commits[-1].opening if self.commits else None

    def finished(self, step: str, options: str | None = None) -> Commit | None:
        """Return the step's commit, if any. Raise if `options` is given and does not match it."""
        commit = next((commit for commit in self.commits if commit.step == step), None)
        if commit and options not in (None, commit.options):
            raise OptionsChangedError(
                f"{step} was published with {commit.options}, not with {options}"
            )
        return commit

    def last_change(self, table: str) -> Commit | None:
        """Return the latest commit that wrote to the table, if any."""
        return next(
            (commit for commit in reversed(self.commits) if table in commit.parts), None
        )

    def layout(self, table: str) -> PartitionLayout | None:
        """Return the table's partition layout, if any."""
        latest_commit = self.last_change(table)
        return latest_commit and latest_commit.parts[table].layout

    def read(
        self,
        table: str,
        partitions: Collection[str] | None = None,
        *,
        dated: bool = False,
    ) -> DataFrame:
        """Read a table's committed rows, optionally limited to the named partition directories.

        If `dated` is set, include the partition column of a date-partitioned table.
        """
        if not (parts := get_active_parts(self.commits, table)):
            raise FileNotFoundError(
                f"no table {table} has been published in {self.folder}"
            )
        return self._scan(parts, partitions, dated=dated)

    def read_if_any(self, table: str) -> DataFrame | None:
        """Like `read`, but return None if the table has no commits yet."""
        return self.read(table) if self.last_change(table) else None

    def unpublished(self, table: str, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of `df` whose key is not yet in the table."""
        existing_df = self.read_if_any(table)
        return (
            df
            if existing_df is None
            else df.join(existing_df.select(key), key, "left_anti")
        )

    def written_by(self, step: str, table: str) -> DataFrame:
        """Return only the rows that a committed step wrote to a table."""
        return self._scan([self.finished(step).parts[table]])

    def _write(self, write: TableWrite) -> TablePart:
        table, mode, df, layout, overwrites, after_id = write
        layout = layout or self.layout(table)
        if mode != REPLACE and self.last_change(table) and layout != self.layout(table):
            raise ValueError(
                f"{table} has the layout {self.layout(table)}, not {layout}"
            )
        part_dir = f"{table}/part={len(self.commits) + 1:08d}-{uuid.uuid4().hex}"
        path = f"{self.folder}/{part_dir}"
        # Hash buckets are sized in bytes, so the compact format would put more rows in each bucket.
        write_part = partial(write_measured, compact=not (layout and layout.buckets))
        if layout:
            df = layout.arrange(df)
            num_rows = write_part(df, path, [layout.column], [layout.order])["rows"]
            partitions = Location(self.spark, path).names()
        else:
            num_rows = write_part(df, path)["rows"]
            partitions = []
        if mode == OVERWRITE and (
            unexpected_partitions := set(partitions).difference(overwrites)
        ):
            raise ValueError(
                f"rows for {table} lie in {min(unexpected_partitions)}, which is not overwritten"
            )
        last_id = None if after_id is None else after_id + num_rows
        schema = df.schema.toNullable().toDDL()
        return TablePart(
            part_dir,
            mode,
            schema,
            num_rows,
            last_id,
            layout,
            partitions,
            sorted(overwrites),
        )

    def _scan(
        self,
        parts: Sequence[TablePart],
        partitions: Collection[str] | None = None,
        *,
        dated: bool = False,
    ) -> DataFrame:
        latest_part = parts[-1]
        reader = self.spark.read.schema(f"{latest_part.schema}, part string")
        reader = reader.option(
            "basePath", f"{self.folder}/{latest_part.folder.rpartition('/')[0]}"
        )
        df = reader.parquet(
            *(
                f"{self.folder}/{name}"
                for name in iter_active_folders(parts, partitions)
            )
        )
        drop_partition_col = latest_part.layout and (
            latest_part.layout.buckets or not dated
        )
        return df.drop(
            "part", *([latest_part.layout.column] if drop_partition_col else [])
        )

    def _announce(self, commit: Commit) -> None:
        commit_log_path = str(self.commit_log)
        spark_context = self.spark.sparkContext
        for session, session_listeners in list(_listeners.items()):
            for watched_path, listener in list(session_listeners.values()):
                if (
                    watched_path == commit_log_path
                    and session.sparkContext is spark_context
                ):
                    listener(session, commit)


def remove_listener(spark: SparkSession, name: str) -> None:
    """Unregister the named listener from the session, if present."""
    _listeners.get(spark, {}).pop(name, None)


def get_active_parts(commits: Sequence[Commit], table: str) -> list[TablePart]:
    """Return a table's active parts as of these commits: its latest replace and all later parts."""
    parts: list[TablePart] = []
    for commit in commits:
        if part := commit.parts.get(table):
            if part.mode == REPLACE:
                parts.clear()
            parts.append(part)
    return parts


def iter_active_folders(
    parts: Sequence[TablePart], partitions: Collection[str] | None = None
) -> Iterator[str]:
    """Yield the directories not overwritten by a later part, optionally limited to `partitions`."""
    overwritten: set[str] = set()
    for part in reversed(parts):
        active = set(part.partitions) - overwritten
        active = active if partitions is None else active.intersection(partitions)
        if len(active) == len(part.partitions):
            yield part.folder
        else:
            yield from (f"{part.folder}/{name}" for name in sorted(active))
        overwritten.update(part.overwrites)


def _parse_commit(text: str) -> Commit:
    entry = json.loads(text)
    parts = {
        table: TablePart(
            **{**part, "layout": part["layout"] and PartitionLayout(**part["layout"])}
        )
        for table, part in entry["parts"].items()
    }
    base_snapshot = entry["opening"] and BaseSnapshot(*entry["opening"])
    return Commit(entry["step"], entry["options"], parts, base_snapshot)

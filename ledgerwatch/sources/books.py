"""Read a ledger, either from its input directory or with the changes committed by jobs applied."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.ledger import Ledger
from ledgerwatch.schema import ACCOUNTS, LEDGER_TABLES, Table
from ledgerwatch.sources.files import Location, short_hash
from ledgerwatch.sources.layouts import PartitionLayout
from ledgerwatch.sources.output import (
    APPEND,
    REPLACE,
    Commit,
    BaseSnapshot,
    Output,
    TableWrite,
    get_active_parts,
)
from ledgerwatch.sources.rewrites import choose_bucket_layout, build_upsert_write
from ledgerwatch.sources.tables import (
    conform_to_schema,
    fingerprint,
    read_table,
    table_path,
)


class BaseLedgerChangedError(RuntimeError):
    """Raised when a base ledger table that an output directory depends on has been rewritten."""


class Books(Output):
    """An output directory that tracks incremental changes to a ledger.

    The input directory of the first committed step is the base ledger (`opening_ledger`). Its tables
    are read in place, so appending a day's transfers does not copy the full history. Reads fail if
    the base files have changed. Later runs read only their feeds from their own input directory.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str | None = None
    ):
        super().__init__(spark, output_dir)
        base_snapshot = super().opening()
        self.opening_ledger = (
            base_snapshot.folder if base_snapshot else str(Location(spark, input_dir))
        )

    def opening(self) -> BaseSnapshot:
        if base_snapshot := super().opening():
            return base_snapshot
        locations = {table.name: self._opening_files(table) for table in LEDGER_TABLES}
        file_stats = {
            name: path.describe_files()
            for name, path in locations.items()
            if path.exists()
        }
        return BaseSnapshot(self.opening_ledger, file_stats)

    def ledger(self, as_of_step: str | None = None) -> Ledger:
        """Return the ledger as of a step (default: latest). Later steps do not affect it."""
        return Ledger(partial(self._table, self._history(as_of_step)))

    def ledger_before(self, step: str) -> Ledger:
        """Return the ledger as it was immediately before a committed step."""
        return Ledger(partial(self._table, self._history(step)[:-1]))

    def version(self, as_of_step: str | None = None) -> str:
        """Return a version hash of the ledger tables as of a step (default: latest)."""
        history = self._history(as_of_step)
        part_dirs = (
            part.folder
            for table in LEDGER_TABLES
            for part in get_active_parts(history, table.name)
        )
        return short_hash(self.opening_ledger, *part_dirs)

    def last_id(self, table: Table) -> int:
        """Return the table's maximum key, or 0. Scans only if its latest part does not record it."""
        return self.last_ids(table)[0]

    def last_ids(self, *tables: Table) -> list[int]:
        """Return the `last_id` of each table, using a single query for those that need a scan."""
        max_ids = {
            name: part.last_id
            for commit in self.commits
            for name, part in commit.parts.items()
        }
        if tables_to_scan := [
            table for table in tables if max_ids.get(table.name) is None
        ]:
            max_ids.update(
                zip(
                    (table.name for table in tables_to_scan),
                    self.ledger().last_ids(*tables_to_scan),
                )
            )
        return [max_ids[table.name] for table in tables]

    def appended_by(self, step: str, table: Table) -> DataFrame:
        """Return the rows that a committed step appended to a ledger table."""
        return self.written_by(step, table.name)

    def buckets_of(self, *account_id_cols: str) -> Column:
        """Return an aggregate that collects the buckets of these account IDs, for `accounts_in`."""
        layout = self.layout(ACCOUNTS.name)
        return (
            layout.partitions_of(*account_id_cols)
            if layout
            else F.lit(None).cast("array<string>")
        )

    def accounts_in(self, buckets: Collection[str] | None) -> DataFrame:
        """Read the accounts in the given hash buckets, pruning the rest. None reads all accounts."""
        return (
            self.ledger().accounts
            if buckets is None
            else self.read(ACCOUNTS.name, buckets)
        )

    def change_rows(
        self, table: Table, df: DataFrame, is_changed: Column
    ) -> TableWrite:
        """Build a write that overwrites only the date partitions or hash buckets with changed rows.

        `df` holds the rows from `ledger` or `accounts_in` with their updated values. Keys and
        timestamps must not change. The first update rewrites the whole table to apply its layout.
        """
        layout = _get_date_layout(table)
        layout = layout or choose_bucket_layout(
            self, table.name, table.key, self.ledger().table(table)
        )
        if not (self.layout(table.name) and _has_full_snapshot(self.commits, table)):
            return TableWrite(table.name, REPLACE, conform_to_schema(df, table), layout)
        return build_upsert_write(
            self,
            table.name,
            layout,
            conform_to_schema(df.filter(is_changed), table),
            [table.key],
        )

    def own_copies(self, *tables: Table) -> list[TableWrite]:
        """Build a full snapshot write for each given table that still depends on the base ledger."""
        ledger = self.ledger()
        tables_to_copy = (
            table for table in tables if not _has_full_snapshot(self.commits, table)
        )
        return [
            build_replace_write(table, ledger.table(table)) for table in tables_to_copy
        ]

    def _history(self, step: str | None) -> list[Commit]:
        steps = [commit.step for commit in self.commits]
        return self.commits[: steps.index(step) + 1 if step else None]

    def _table(self, history: Sequence[Commit], table: Table) -> DataFrame:
        parts = get_active_parts(history, table.name)
        if _has_full_snapshot(history, table):
            return self._scan(parts, dated=True)
        if base_snapshot := super().opening():
            base_path = self._opening_files(table)
            expected_stats = base_snapshot.files.get(table.name)
            actual_stats = base_path.describe_files()
            if expected_stats not in (None, actual_stats):
                raise BaseLedgerChangedError(
                    f"{base_path} had {expected_stats}, but has {actual_stats}"
                )
        base_df = read_table(self.spark, self.opening_ledger, table, dated=True)
        if not parts:
            return base_df
        return base_df.unionByName(
            self._scan(parts, dated=True), allowMissingColumns=True
        )

    def _opening_files(self, table: Table) -> Location:
        return Location(self.spark, table_path(self.opening_ledger, table))


LedgerSource = Ledger | Books | str


def append_rows(table: Table, df: DataFrame, after_id: int | None = None) -> TableWrite:
    """Build a write that appends rows to a ledger table, filling missing columns with defaults.

    Transfers and flags are partitioned by date. Other tables keep their existing layout.
    """
    return TableWrite(
        table.name,
        APPEND,
        conform_to_schema(df, table),
        _get_date_layout(table),
        after_id=after_id,
    )


def build_replace_write(table: Table, df: DataFrame) -> TableWrite:
    """Build a full replacement of a ledger table, with the same schema and layout as appends."""
    return TableWrite(
        table.name, REPLACE, conform_to_schema(df, table), _get_date_layout(table)
    )


def build_quarantine_write(
    feed: Table, rejected_df: DataFrame, unless_in: Output | None = None
) -> TableWrite:
    """Build a write that appends a feed's rejected rows and their `outcome` to `quarantine/<feed>`.

    Rows whose key is already quarantined in `unless_in` are skipped.
    """
    table_name = f"quarantine/{feed.name}"
    df = rejected_df.select(*feed.columns, "outcome")
    return TableWrite(
        table_name,
        APPEND,
        unless_in.unpublished(table_name, df, feed.key) if unless_in else df,
    )


def open_books(spark: SparkSession, source: Books | str) -> Books:
    """Open an input or output directory as `Books`, including all commits made so far."""
    if isinstance(source, Books):
        return Books(spark, source.opening_ledger, source.folder)
    return Books(spark, source, source)


def open_ledger(spark: SparkSession, source: LedgerSource) -> Ledger:
    """Open the ledger in an input or job output directory. A `Ledger` is returned unchanged."""
    return source if isinstance(source, Ledger) else open_books(spark, source).ledger()


def open_versioned(spark: SparkSession, ledger_dir: str) -> tuple[Ledger, str]:
    """Return a directory's ledger and a version hash that reruns can use to detect changes."""
    books = open_books(spark, ledger_dir)
    if any(books.last_change(table.name) for table in LEDGER_TABLES):
        return books.ledger(), books.version()
    return books.ledger(), fingerprint(spark, ledger_dir, *LEDGER_TABLES)


def _get_date_layout(table: Table) -> PartitionLayout | None:
    return table.date_column and PartitionLayout(
        table.date_column, table.time_column, table.key
    )


def _has_full_snapshot(history: Sequence[Commit], table: Table) -> bool:
    return any(part.mode == REPLACE for part in get_active_parts(history, table.name))

"""Helpers to build, write and read small input tables without Spark."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerwatch import schema
from ledgerwatch.schema import Table

TABLES = {
    table.name: table for table in vars(schema).values() if isinstance(table, Table)
}

# The base timestamp falls on a Monday.
START = datetime(2025, 3, 3, tzinfo=timezone.utc)


def at(seconds: float | None) -> datetime | None:
    return None if seconds is None else START + timedelta(seconds=seconds)


def money(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def make_user(user_id, name="Asha") -> tuple:
    return user_id, name, None, None


def account(account_id, balance=0, status="ACTIVE", owner=1) -> tuple:
    return account_id, owner, money(balance), status


def make_method(payment_id, method_type="UPI", status="ACTIVE", owner=1) -> tuple:
    return payment_id, owner, method_type, status


def transfer(txn_id, sender=1, receiver=2, amount=10, seconds=0, payment_id=1) -> tuple:
    return txn_id, sender, receiver, payment_id, money(amount), "SUCCESS", at(seconds)


def make_flag(
    fraud_id, txn_id, reason="Wallet > 10K", seconds=0, status="Pending"
) -> tuple:
    return fraud_id, txn_id, reason, at(seconds), status


def make_request(
    request_id, sender, receiver, amount, payment_id=1, seconds=0
) -> tuple:
    return request_id, sender, receiver, money(amount), payment_id, at(seconds)


def make_arrow_table(table: Table, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def write_file(path: Path, table: Table, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)


def write_tables(folder: Path, **rows: Iterable[tuple]) -> str:
    """Write every table to `folder` as Parquet. Omitted tables are written empty."""
    assert rows.keys() <= TABLES.keys()
    for name, table in TABLES.items():
        write_file(folder / f"{name}.parquet", table, rows.get(name, ()))
    return str(folder)


def read_records(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()

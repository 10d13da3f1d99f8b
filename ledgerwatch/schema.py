"""Schemas and constraints for the ledger tables and their input feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
TEXT = StringType()
TIME = TimestampType()
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)

SENDER = "sender_account_id"
RECEIVER = "receiver_account_id"

# Status values used by the jobs. Matching is exact, including case and whitespace.
ACTIVE = "ACTIVE"
BLOCKED = "BLOCKED"
INACTIVE = "INACTIVE"
SUCCESS = "SUCCESS"
PENDING = "Pending"
CONFIRMED = "Confirmed"
CLEARED = "Cleared"
CASE_STATUSES = (PENDING, CONFIRMED, CLEARED)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: ordered columns (primary key first) and row constraints.

    Event tables may be partitioned by `date_column`, which is derived from `time_column`, or
    bucketed by `bucket_column` on export.
    """

    name: str
    columns: Mapping[str, DataType]
    required: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    non_negative: tuple[str, ...] = ()
    foreign_keys: Mapping[str, Table] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    time_column: str | None = None
    date_column: str | None = None
    bucket_column: str | None = None

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )


USERS = Table(
    "app_users",
    {"user_id": ID, "name": TEXT, "email": TEXT, "mobile": TEXT},
    max_length={"name": 50, "email": 100, "mobile": 15},
)
ACCOUNTS = Table(
    "accounts",
    {"account_id": ID, "user_id": ID, "balance": MONEY, "account_status": TEXT},
    max_length={"account_status": 20},
    non_negative=("balance",),
    foreign_keys={"user_id": USERS},
    defaults={"account_status": ACTIVE},
)
METHODS = Table(
    "payment_methods",
    {"payment_id": ID, "user_id": ID, "method_type": TEXT, "payment_status": TEXT},
    required=("user_id", "method_type"),
    max_length={"method_type": 20, "payment_status": 20},
    foreign_keys={"user_id": USERS},
)
TRANSFERS = Table(
    "transfers",
    {
        "txn_id": ID,
        SENDER: ID,
        RECEIVER: ID,
        "payment_id": ID,
        "amount": MONEY,
        "txn_status": TEXT,
        "txn_time": TIME,
    },
    required=(SENDER, RECEIVER, "payment_id", "amount"),
    max_length={"txn_status": 20},
    foreign_keys={SENDER: ACCOUNTS, RECEIVER: ACCOUNTS, "payment_id": METHODS},
    time_column="txn_time",
    date_column="txn_date",
    bucket_column="txn_id",
)
FRAUD_LOG = Table(
    "fraud_log",
    {
        "fraud_id": ID,
        "txn_id": ID,
        "reason": TEXT,
        "fraud_time": TIME,
        "case_status": TEXT,
    },
    required=("txn_id",),
    max_length={"reason": 100, "case_status": 20},
    foreign_keys={"txn_id": TRANSFERS},
    defaults={"case_status": PENDING},
    time_column="fraud_time",
    date_column="fraud_date",
    bucket_column="txn_id",
)
LEDGER_TABLES = (USERS, ACCOUNTS, METHODS, TRANSFERS, FRAUD_LOG)

# Feeds are unvalidated input, so they declare only column types. The key defines arrival order.
TRANSFER_REQUESTS = Table(
    "transfer_requests",
    {
        "request_id": ID,
        SENDER: ID,
        RECEIVER: ID,
        "amount": MONEY,
        "payment_id": ID,
        "request_time": TIME,
    },
)
ACCOUNT_CHANGES = Table(
    "account_changes",
    {
        "change_id": ID,
        "account_id": ID,
        "balance": MONEY,
        "account_status": TEXT,
        "change_time": TIME,
    },
)
CASE_VERDICTS = Table(
    "case_verdicts",
    {"verdict_id": ID, "fraud_id": ID, "case_status": TEXT, "verdict_time": TIME},
)
INCOMING_USERS = Table("incoming_users", {"row_id": ID, **USERS.columns})
INCOMING_ACCOUNTS = Table(
    "incoming_accounts",
    {"row_id": ID, **ACCOUNTS.columns, "status_omitted": BooleanType()},
)
INCOMING_METHODS = Table("incoming_methods", {"row_id": ID, **METHODS.columns})
INCOMING_TRANSFERS = Table("incoming_transfers", {"row_id": ID, **TRANSFERS.columns})

# Maps each target table to its feed of candidate rows to insert.
INSERT_FEEDS = {
    USERS: INCOMING_USERS,
    ACCOUNTS: INCOMING_ACCOUNTS,
    METHODS: INCOMING_METHODS,
    TRANSFERS: INCOMING_TRANSFERS,
}

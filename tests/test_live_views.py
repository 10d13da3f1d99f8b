"""Tests that views and the balance function reflect ledger updates without re-registration."""

from __future__ import annotations

from collections import Counter

import pytest
from ledgerwatch.plans.accounts import block_fraud_accounts, update_accounts
from ledgerwatch.plans.live import query_live_ledger
from ledgerwatch.plans.posting import post_transfers
from tests.builders import (
    account,
    at,
    make_flag,
    make_method,
    money,
    read_records,
    transfer,
    make_user,
)
from tests.compare import assert_same_rows, collect_rows
from tests.serial import SerialLedger

LIVE_VIEWS_SQL = """SELECT (SELECT count(*) FROM fraud_transactions),
    (SELECT count(*) FROM blocked_accounts), get_balance(1)"""


@pytest.fixture
def folder(make_input) -> str:
    return make_input(
        app_users=[make_user(1)],
        accounts=[account(1, "12.34"), account(2, None)],
        payment_methods=[make_method(1, status="INACTIVE")],
        transfers=[transfer(1)],
        fraud_log=[make_flag(1, 1)],
        incoming_transfers=[(1, *transfer(2))],
        account_changes=[(1, 1, money(5), "BLOCKED", at(0))],
    )


def test_live_queries_match_serial_ledger_at_every_stage(spark, messy_dir, output_dir):
    serial, expected = SerialLedger(messy_dir), []
    user_ids = {row["user_id"] for row in read_records(messy_dir, "app_users")}
    for stage, run_stage in (
        ("OPENING", list),
        ("SETTLED", serial.book),
        ("SWEPT", serial.sweep),
    ):
        run_stage()
        transfers, flag_counts, amounts = (
            {row[0]: row for row in serial.transfers},
            Counter(),
            Counter(),
        )
        for _, sender, _, _, amount, *_ in (
            transfers[row[1]] for row in serial.fraud_log
        ):
            flag_counts[sender] += 1
            amounts[sender] += amount
        for account_id, user_id, balance, status in collect_rows(
            serial.accounts.values()
        ):
            listed_blocked = status == "BLOCKED" and user_id in user_ids
            expected.append(
                (
                    stage,
                    account_id,
                    balance,
                    listed_blocked,
                    flag_counts[account_id],
                    amounts[account_id],
                )
            )
    result = query_live_ledger(spark, messy_dir, output_dir)
    assert_same_rows(result, expected)
    assert result.schema.simpleString() == (
        "struct<stage:string,account_id:bigint,balance:decimal(12,2),listed_blocked:boolean,"
        "flag_count:bigint,flagged_amount:decimal(22,2)>"
    )

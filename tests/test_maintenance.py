"""Tests for the output and rerun behavior of the loading, posting, account and publishing jobs."""

from __future__ import annotations

import pytest

from ledgerwatch import Limits, Output, open_ledger
from ledgerwatch.operators.accounts import UnknownAccountError
from ledgerwatch.plans import accounts, history, posting, upkeep, verdicts
from tests.builders import (
    account,
    at,
    make_flag,
    make_method,
    money,
    read_records,
    make_request,
    transfer,
)
from tests.compare import assert_matches_sql, assert_same_rows


def test_duplicate_transfers_in_new_delivery_are_not_flagged_again(
    spark, make_input, output_dir
):
    tables = {
        "accounts": [account(1), account(2, status="BLOCKED")],
        "payment_methods": [
            make_method(1, "WALLET"),
            make_method(2, "WALLET", "INACTIVE"),
        ],
        "incoming_transfers": [
            (1, *transfer(9, sender=2, receiver=1, amount="50.01", payment_id=2)),
            (2, *transfer(8, amount=50)),
        ],
    }
    first_df, second_df = (
        posting.detect_fraud(
            spark,
            make_input(**tables),
            output_dir,
            limits=Limits(wallet=50),
            delivery_id=delivery_id,
        )
        for delivery_id in ("first", "second")
    )
    assert_same_rows(
        first_df.select("fraud_id", "txn_id", "reason"),
        [
            (1, 9, "Wallet > 10K"),
            (2, 9, "Blocked account used"),
            (3, 9, "Inactive payment method"),
        ],
    )
    assert second_df.count() == 0
    assert_same_rows(open_ledger(spark, output_dir).fraud_log, first_df)


def test_update_replaces_accounts_and_quarantines_invalid_changes(
    spark, messy_dir, output_dir
):
    result = accounts.update_accounts(spark, messy_dir, output_dir)
    assert_same_rows(
        open_ledger(spark, output_dir).accounts, result.drop("changes_applied")
    )
    rejected_ids = {
        (row["change_id"],)
        for row in read_records(messy_dir, "account_changes")
        if (row["balance"] or 0) < 0 or len(row["account_status"] or "") > 20
    }
    quarantined_df = Output(spark, output_dir).read("quarantine/account_changes")
    assert_same_rows(quarantined_df.select("change_id"), rejected_ids)


def test_duplicate_or_late_change_does_not_overwrite_newer_change(
    spark, make_input, output_dir
):
    first_change = (1, 1, money(70), None, at(50))
    first_dir = make_input(accounts=[account(1, 5)], account_changes=[first_change])
    second_dir = make_input(
        account_changes=[first_change, (2, 1, money(9), "BLOCKED", at(40))]
    )
    accounts.update_accounts(spark, first_dir, output_dir)
    result = accounts.update_accounts(spark, second_dir, output_dir)
    assert_same_rows(result, [(1, 1, 70, "BLOCKED", 2)])


def test_block_fraud_accounts_is_idempotent(spark, messy_dir, output_dir):
    accounts.block_fraud_accounts(spark, messy_dir, output_dir)
    result = accounts.block_fraud_accounts(spark, messy_dir, output_dir)
    assert_matches_sql(result, "block_fraud_accounts", messy_dir)
    assert_same_rows(
        open_ledger(spark, output_dir).accounts, result.select(result.columns[:4])
    )
    blocked_df = (
        Output(spark, output_dir).read(accounts.SWEPT_ACCOUNTS).select("account_id")
    )
    assert_same_rows(blocked_df, result.filter("blocked_by_sweep").select("account_id"))


def test_late_verdict_does_not_overwrite_newer_verdict(spark, make_input, output_dir):
    first_batch = [
        (1, 1, "Cleared", at(50)),
        (2, 9, "Cleared", at(0)),
        (3, 1, "cleared", at(60)),
    ]
    for batch in (first_batch, [*first_batch[1:], (4, 1, "Confirmed", at(40))]):
        input_dir = make_input(
            accounts=[account(1, 5, "BLOCKED"), account(2, 5, "BLOCKED")],
            transfers=[transfer(7)],
            fraud_log=[make_flag(1, 7)],
            case_verdicts=batch,
        )
        result = verdicts.record_verdicts(spark, input_dir, output_dir)
        assert_same_rows(result, [(1, 7, "Cleared", at(50), 1, "ACTIVE", True)])

    ledger = open_ledger(spark, output_dir)
    output = Output(spark, output_dir)
    assert_same_rows(ledger.fraud_log, [make_flag(1, 7, status="Cleared")])
    assert_same_rows(ledger.accounts, [account(1, 5), account(2, 5, "BLOCKED")])
    assert_same_rows(output.read(verdicts.UNBLOCKED_ACCOUNTS), [(1,)])
    quarantined_df = output.read("quarantine/case_verdicts").select(
        "verdict_id", "outcome"
    )
    assert_same_rows(quarantined_df, [(2, "UNKNOWN_FLAG"), (3, "UNKNOWN_STATUS")])


def test_transfers_sent_while_blocked_are_listed(spark, messy_dir, output_dir):
    history_df = history.account_status_history(spark, messy_dir, output_dir)
    blocked_df = history_df.filter("account_status = 'BLOCKED' AND sent_count > 0")
    transfers_df = Output(spark, output_dir).read(history.SENT_WHILE_BLOCKED)
    assert transfers_df.count() > 0
    assert_same_rows(
        transfers_df.groupBy("sender_account_id", "version").count(),
        blocked_df.select("account_id", "version", "sent_count"),
    )


def test_get_balance_raises_for_unknown_account_only_in_strict_mode(spark, make_input):
    account_rows = [account(1, "7.50"), account(2, None)]
    requests = [
        make_request(key, sender, 1, 5) for key, sender in enumerate([1, 1, 2, None, 3])
    ]
    input_dir = make_input(accounts=account_rows, transfer_requests=requests)
    known_balances = [(1, money("7.50"), True), (2, None, True)]
    assert_same_rows(
        accounts.get_balance(spark, input_dir), [*known_balances, (3, None, False)]
    )
    with pytest.raises(UnknownAccountError, match="account 3"):
        accounts.get_balance(spark, input_dir, strict=True)
    input_dir = make_input(accounts=account_rows, transfer_requests=requests[:-1])
    assert_same_rows(
        accounts.get_balance(spark, input_dir, strict=True), known_balances
    )


def test_append_missing_flags_is_idempotent(spark, messy_dir, output_dir):
    assert upkeep.append_missing_flags(spark, messy_dir, output_dir).count() > 0
    assert upkeep.append_missing_flags(spark, messy_dir, output_dir).count() == 0


def test_export_fails_if_directory_exists(spark, messy_dir, tmp_path):
    with pytest.raises(FileExistsError):
        upkeep.export_ledger(spark, messy_dir, str(tmp_path))

"""Tests that redelivering the same rows is idempotent, even with new file timestamps and paths."""

from __future__ import annotations

import shutil
from functools import partial
from pathlib import Path

import pytest

from ledgerwatch import Limits, Output
from ledgerwatch.plans import accounts, posting
from ledgerwatch.sources.output import OptionsChangedError
from ledgerwatch.streaming.blocking import stream_block_accounts
from tests.builders import account, at, money
from tests.compare import assert_same_rows, collect_rows

SINGLE_STEP_COMMANDS = """load_master_data post_transfers update_accounts block_fraud_accounts settle_transfers
    process_batch record_verdicts account_status_history append_missing_flags account_risk_profile
    daily_fraud_summary""".split()
MULTI_STEP_COMMANDS = """process_daily_batches stream_detect_fraud stream_process_transfers
    stream_block_accounts stream_fraud_monitor stream_account_totals
    stream_transfer_bursts stream_score_transfers append_rows query_live_ledger""".split()


def published(spark, output_dir: Path) -> dict[str, list]:
    """Collect all published tables, dropping `already_blocked` as a blocking rerun changes it."""
    output = Output(spark, str(output_dir))
    tables = {table for commit in output.commits for table in commit.parts}
    return {
        table: collect_rows(output.read(table).drop("already_blocked"))
        for table in tables
    }


def test_overlapping_changes_are_counted_but_stored_once(spark, make_input, output_dir):
    first_batch = [(1, 1, money(70), None, at(0)), (2, 1, money(-1), None, at(1))]
    for changes in (first_batch, [*first_batch, (3, 1, None, "BLOCKED", at(2))]):
        input_dir = make_input(accounts=[account(1)], account_changes=changes)
        result = accounts.update_accounts(spark, input_dir, output_dir)
    assert_same_rows(result, [(1, 1, 70, "BLOCKED", 2)])
    tables = published(spark, output_dir)
    assert tables["accounts"] == [(1, 1, 70, "BLOCKED")]
    assert (
        len(tables["applied_changes"]),
        len(tables["quarantine/account_changes"]),
    ) == (2, 1)


def test_redelivery_deduplicates_by_id_and_rejects_changed_options(
    spark, messy_dir, empty_dir, output_dir
):
    detect = partial(
        posting.detect_fraud, spark, output_dir=output_dir, delivery_id="monday"
    )
    assert_same_rows(detect(messy_dir), detect(empty_dir))
    with pytest.raises(OptionsChangedError):
        detect(messy_dir, limits=Limits(upi=1))
    stream_block_accounts(spark, empty_dir, output_dir)
    with pytest.raises(OptionsChangedError):
        stream_block_accounts(spark, empty_dir, output_dir, max_flags=5)

"""The standard report set: two views and 51 analytical reports."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.reports import (
    activity,
    amounts,
    flags,
    flows,
    owners,
    risk,
    sequences,
    views,
)
from ledgerwatch.sources.books import LedgerSource

Report = Callable[[SparkSession, LedgerSource], DataFrame]

# Reports that sort every transfer are listed first so they don't become stragglers in a full run.
UNDATED_REPORTS = (
    sequences.rolling_average_amount,
    sequences.back_to_back_transactions,
    sequences.longest_gap,
    sequences.increasing_amount_senders,
    sequences.decreasing_amount_senders,
    amounts.amount_percent_rank,
    amounts.top_five_percent,
    amounts.median_amount,
    amounts.top_three_per_method,
    amounts.above_own_average,
    amounts.amount_outliers,
    amounts.near_maximum_transactions,
    owners.transaction_parties,
    owners.blocked_repeat_offenders,
    owners.user_fraud_score,
    owners.fraud_contribution,
    owners.fraud_exceeds_normal,
    owners.multi_method_fraud_users,
    owners.users_without_transactions,
    owners.volume_exceeds_balance,
    flows.circular_transfers,
    flows.debit_credit_totals,
    flows.net_outflow,
    flows.riskiest_pair,
    flows.high_fan_out_senders,
    flows.senders_to_flagged_accounts,
    flows.fraud_senders_and_receivers,
    views.fraud_transactions,
    views.blocked_accounts,
    risk.account_risk_score,
    risk.fraud_density,
    risk.zero_balance_high_volume,
    risk.transaction_risk_level,
    flags.fraud_by_method,
    flags.fraud_ratio_by_method,
    flags.daily_fraud_trend,
    flags.fraud_reason_share,
    flags.highest_fraud_amount,
    flags.last_transaction_flagged,
    flags.fraud_vs_normal_average,
    flags.clean_high_volume_senders,
    activity.duplicate_amounts,
    activity.repeated_amount_senders,
    activity.micro_transaction_senders,
    activity.above_average_frequency,
    activity.three_transaction_senders,
    activity.always_high_value_senders,
    activity.single_high_value_senders,
    activity.first_last_transaction,
    activity.peak_hour,
    activity.weekday_vs_weekend,
)
DATED_REPORTS = (activity.recently_active_accounts, flags.recent_repeat_fraud)


def get_standard_reports(as_of: datetime) -> dict[str, Report]:
    """Return the standard reports by name, with lookback windows anchored at `as_of`."""
    return {
        **{report.__name__: report for report in UNDATED_REPORTS},
        **{report.__name__: partial(report, as_of=as_of) for report in DATED_REPORTS},
    }

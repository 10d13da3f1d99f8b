"""Trace funds through accounts using first-in, first-out (FIFO) allocation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.money import cents, from_cents
from ledgerwatch.operators.joins import repartition_by_size, lookup
from ledgerwatch.operators.ordering import RANGE_COLUMN, RangePartitionedOrder
from ledgerwatch.schema import RECEIVER, SENDER
from ledgerwatch.sources.books import LedgerSource, open_ledger
from ledgerwatch.sources.staging import release_staged, stage, stage_with_metrics

_RUNNING_TOTAL_EXPRS = {"paid": "-least(change, 0)", "received": "greatest(change, 0)"}
_OPENING_BALANCE_AGGS = {"gained": "sum(change)", "shortfall": "max(paid - received)"}

_PAYMENT_START = "paid + change"
_PAYMENT_STRUCT = "struct(txn_id, other, paid AS end)"
_RECEIPT_START = "opening + received - change"
_RECEIPT_STRUCT = "struct(txn_id, flagged, opening + received AS end)"
_OPENING_STRUCT = "struct(bigint(NULL) AS txn_id, false AS flagged, opening AS end)"


def trace_funds(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Allocate each payment to the receipts that funded it, marking flagged receipts.

    Funds are spent in FIFO order, starting with the opening balance, which has a null
    `source_txn_id`. A negative transfer is treated as a payment in the opposite direction.

    Running totals map an account's receipts and payments to two sequences of intervals, in cents.
    An allocation is the overlap of a receipt interval and a payment interval, so one sort by
    interval start finds all allocations without a join. Each account is shuffled once and traced
    within its partition, unless it has too many rows for a single task.
    """
    ledger = open_ledger(spark, source)
    legs, leg_count = _split_transfer_legs(ledger.marked_transfers)
    ordered = RangePartitionedOrder(legs, ["txn_id"], ["account_id"], size=leg_count)
    skewed_ids = ", ".join(f"{account_id}L" for (account_id,) in ordered.cut_groups())
    is_skewed = F.expr(f"account_id IN ({skewed_ids})" if skewed_ids else "false")
    single_range_legs = repartition_by_size(
        ordered.rows.filter(~is_skewed), leg_count, "account_id"
    )
    allocations = _trace_single_range_accounts(single_range_legs, ledger.accounts)
    return (
        allocations.union(_trace_skewed_accounts(ordered, is_skewed, ledger.accounts))
        if skewed_ids
        else allocations
    )


def _split_transfer_legs(marked_transfers: DataFrame) -> tuple[DataFrame, int]:
    """Return the debit and credit legs of each transfer, in cents, and the total leg count."""
    eligible = marked_transfers.filter(f"amount != 0 AND {SENDER} != {RECEIVER}")
    amount = cents(F.col("amount"))
    is_flagged = F.col("flag_count") > 0
    transfers, metrics = stage_with_metrics(
        eligible.select(
            "txn_id",
            SENDER,
            RECEIVER,
            amount.alias("cents"),
            is_flagged.alias("flagged"),
        ),
        compact=True,
    )
    legs = transfers.selectExpr(
        f"stack(2, {SENDER}, {RECEIVER}, -cents, {RECEIVER}, {SENDER}, cents)"
        " AS (account_id, other, change)",
        "txn_id",
        "flagged",
    )
    return legs, 2 * metrics["rows"]


def _trace_single_range_accounts(legs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute allocations for accounts that fit in one range, preserving their partitioning."""
    account_window = Window.partitionBy("account_id", RANGE_COLUMN)
    txn_window = account_window.orderBy("txn_id")
    totals = {
        name: F.sum(F.expr(expr)).over(txn_window)
        for name, expr in _RUNNING_TOTAL_EXPRS.items()
    }
    movements = legs.withColumns(
        {**totals, "is_first": F.row_number().over(txn_window) == 1}
    )
    # Duplicate each account's first row to represent its opening balance.
    exploded = (
        movements.withColumns(
            {
                name: F.expr(expr).over(account_window)
                for name, expr in _OPENING_BALANCE_AGGS.items()
            }
        )
        .withColumn(
            "opens", F.expr("explode(if(is_first, array(true, false), array(false)))")
        )
        .withColumn("receives", F.expr("opens OR change > 0"))
    )
    balances = accounts.selectExpr("account_id AS holder", "balance")
    intervals = (
        exploded.join(balances, F.expr("account_id = holder AND receives"), "left")
        .withColumn("opening", _infer_opening_balance())
        .filter("NOT opens OR opening > 0")
        .selectExpr(
            "account_id",
            RANGE_COLUMN,
            f"if(opens, 0, if(receives, {_RECEIPT_START}, {_PAYMENT_START})) AS start",
            "receives",
            f"if(receives, NULL, {_PAYMENT_STRUCT}) AS payment",
            f"if(opens, {_OPENING_STRUCT}, if(receives, {_RECEIPT_STRUCT}, NULL)) AS receipt",
        )
    )
    fill_window = account_window.orderBy("start", "receives").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return _parts(
        intervals, lambda column: F.last(column, ignorenulls=True).over(fill_window)
    )


def _trace_skewed_accounts(
    by_txn_id: RangePartitionedOrder, is_skewed: Column, accounts: DataFrame
) -> DataFrame:
    """Compute allocations for skewed accounts, range-partitioning again for the second sort."""
    totals = dict(
        zip(
            _RUNNING_TOTAL_EXPRS,
            by_txn_id.running_sums(*map(F.expr, _RUNNING_TOTAL_EXPRS.values())),
        )
    )
    movements = stage(
        by_txn_id.rows.filter(is_skewed).withColumns(totals).drop(RANGE_COLUMN),
        compact=True,
    )
    account_stats = movements.groupBy("account_id").agg(
        *(F.expr(expr).alias(name) for name, expr in _OPENING_BALANCE_AGGS.items())
    )
    enriched = account_stats.join(accounts, "account_id", "left")
    opening_balances = stage(
        enriched.select("account_id", _infer_opening_balance().alias("opening"))
    )
    intervals, metrics = stage_with_metrics(
        _build_amount_intervals(movements, opening_balances), compact=True
    )
    release_staged(movements, opening_balances)

    by_start = RangePartitionedOrder(
        intervals, ["start", "is_receipt"], ["account_id"], size=metrics["rows"]
    )
    return _parts(by_start.rows, by_start.last_known)


def _infer_opening_balance() -> Column:
    """Infer the opening balance from the stored balance, raised if needed to avoid an overdraft."""
    return F.greatest(cents(F.col("balance")) - F.col("gained"), "shortfall", F.lit(0))


def _build_amount_intervals(
    movements: DataFrame, opening_balances: DataFrame
) -> DataFrame:
    payments = movements.filter("change < 0").selectExpr(
        "account_id",
        f"{_PAYMENT_START} AS start",
        "0 AS is_receipt",
        f"{_PAYMENT_STRUCT} AS payment",
    )
    credit_legs = lookup(
        movements.filter("change > 0"),
        opening_balances,
        "account_id",
        spread_by="txn_id",
    )
    positive_balances = opening_balances.filter("opening > 0")
    receipts = credit_legs.selectExpr(
        "account_id",
        f"{_RECEIPT_START} AS start",
        "1 AS is_receipt",
        f"{_RECEIPT_STRUCT} AS receipt",
    ).union(positive_balances.selectExpr("account_id", "0L", "1", _OPENING_STRUCT))
    return payments.unionByName(receipts, allowMissingColumns=True)


def _parts(intervals: DataFrame, forward_fill: Callable[[str], Column]) -> DataFrame:
    """Compute allocations as the overlap of the latest payment and receipt at each interval start."""
    filled_cols = {column: forward_fill(column) for column in ("payment", "receipt")}
    overlap = F.least("payment.end", "receipt.end") - F.col("start")
    matched = intervals.withColumns(filled_cols).filter(
        "payment IS NOT NULL AND receipt IS NOT NULL"
    )
    return matched.filter(overlap > 0).select(
        "payment.txn_id",
        F.col("receipt.txn_id").alias("source_txn_id"),
        F.col("account_id").alias("payer_account_id"),
        F.col("payment.other").alias("payee_account_id"),
        from_cents(overlap).alias("funded_amount"),
        F.col("receipt.flagged").alias("source_flagged"),
    )

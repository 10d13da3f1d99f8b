"""Layering detection: funds forwarded quickly, and almost in full, through a chain of accounts."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.money import cents
from ledgerwatch.functions.times import HOUR, to_micros
from ledgerwatch.operators.joins import lookup
from ledgerwatch.operators.latest import find_latest_in_range
from ledgerwatch.operators.trees import sum_paths_to_root
from ledgerwatch.schema import RECEIVER, SENDER
from ledgerwatch.sources.books import LedgerSource, open_ledger
from ledgerwatch.sources.staging import stage


def relay_chains(
    spark: SparkSession,
    source: LedgerSource,
    *,
    within: timedelta = HOUR,
    share: Decimal = Decimal("0.9"),
) -> DataFrame:
    """Find transfers that forward received funds (relays) and trace each chain to its origin.

    Only timestamped transfers of a positive amount between different accounts are considered. A
    transfer relays one of its sender's receipts if the receipt is strictly earlier, by less than
    `within`, and `share * receipt amount < transfer amount <= receipt amount`. Its source is the
    latest matching receipt, with ties broken by highest ID.

    Sources are followed back to the origin transfer. `chain_length` and `flagged_count` cover the
    transfers on that path, including both endpoints. `back_at_origin` is true if the funds return
    to the original sender.
    """
    if not 0 < share < 1:
        raise ValueError("share must lie between 0 and 1")
    ledger = open_ledger(spark, source)
    txns = ledger.transfers.filter(
        f"isnotnull(txn_time) AND amount > 0 AND {SENDER} != {RECEIVER}"
    )
    txns = txns.withColumns(
        {"time": F.unix_micros("txn_time"), "value": cents(F.col("amount"))}
    )
    share_num, share_den = Decimal(str(share)).as_integer_ratio()
    upper_bound = f"(value::decimal(12) * {share_den} - 1) div {share_num}"
    payments = txns.selectExpr(
        "txn_id AS id",
        f"{SENDER} AS key",
        "time",
        "value AS low",
        f"{upper_bound} AS high",
    )
    receipts = txns.selectExpr("txn_id AS id", f"{RECEIVER} AS key", "time", "value")
    edges = stage(
        find_latest_in_range(
            payments, receipts, to_micros(within), share_den / share_num
        )
    )

    chain_txn_ids = edges.selectExpr("explode(array(id, match)) AS txn_id").distinct()
    is_flagged = F.expr("bigint(flag_count > 0)").alias("flagged")
    chain_txns = ledger.marked_transfers.join(chain_txn_ids, "txn_id", "left_semi")
    chain_txns = stage(chain_txns.select("txn_id", SENDER, RECEIVER, is_flagged))
    relays = stage(edges.toDF("txn_id", "source_txn_id").join(chain_txns, "txn_id"))
    nodes = relays.selectExpr(
        "txn_id AS node", "source_txn_id AS parent", "1L AS n", "flagged"
    )
    paths = sum_paths_to_root(nodes).toDF(
        "txn_id", "origin_txn_id", "relays", "flagged_relays"
    )

    origins = chain_txns.drop(RECEIVER).toDF(
        "origin_txn_id", "origin_account_id", "flagged_origin"
    )
    paths_with_origin = lookup(
        paths, origins, "origin_txn_id", "inner", spread_by="txn_id"
    )
    return paths_with_origin.join(relays, "txn_id").selectExpr(
        "txn_id",
        "source_txn_id",
        "origin_txn_id",
        "origin_account_id",
        "relays + 1 AS chain_length",
        "flagged_relays + flagged_origin AS flagged_count",
        f"{RECEIVER} = origin_account_id AS back_at_origin",
    )

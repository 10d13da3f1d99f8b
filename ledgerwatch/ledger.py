"""A consistent snapshot of the five ledger tables, with joins and aggregates shared by reports."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import cache, cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.money import total
from ledgerwatch.functions.times import DAY, timestamp_literal, time_sort_key
from ledgerwatch.operators.accounts import money_flows
from ledgerwatch.operators.bloom import bloom_prefilter
from ledgerwatch.operators.joins import lookup
from ledgerwatch.operators.ordering import RangePartitionedOrder
from ledgerwatch.schema import (
    ACCOUNTS,
    FRAUD_LOG,
    METHODS,
    SENDER,
    TRANSFERS,
    USERS,
    Table,
)
from ledgerwatch.session import run_in_parallel
from ledgerwatch.sources.staging import stage
from ledgerwatch.sources.tables import drop_date_column


class Ledger:
    """Lazily loaded users, accounts, payment methods, transfers and fraud log tables.

    A *flag* is one row of the fraud log, regardless of reason or case status. A transfer can have
    multiple flags. It is *flagged* if it has at least one and *clean* otherwise.
    """

    def __init__(self, load_table: Callable[[Table], DataFrame]):
        self._open = cache(load_table)
        self.table = cache(lambda table: drop_date_column(self._open(table), table))

    @classmethod
    def of(cls, **dataframes: DataFrame) -> Ledger:
        """Create a ledger from DataFrames keyed by table name."""
        return cls(lambda table: dataframes[table.name])

    @property
    def users(self) -> DataFrame:
        return self.table(USERS)

    @property
    def accounts(self) -> DataFrame:
        return self.table(ACCOUNTS)

    @property
    def methods(self) -> DataFrame:
        return self.table(METHODS)

    @property
    def transfers(self) -> DataFrame:
        return self.table(TRANSFERS)

    @property
    def fraud_log(self) -> DataFrame:
        return self.table(FRAUD_LOG)

    def transfers_since(self, start_time: datetime) -> DataFrame:
        """Return transfers at or after `start_time`, pruning older date partitions."""
        df = self._open(TRANSFERS)
        if TRANSFERS.date_column in df.columns:
            # The margin allows for partition dates or a `start_time` in another time zone.
            date_col = F.col(TRANSFERS.date_column)
            df = df.filter(
                date_col.isNull() | (date_col >= (start_time - 2 * DAY).date())
            )
        return drop_date_column(df, TRANSFERS).filter(
            F.col("txn_time") >= timestamp_literal(start_time)
        )

    @cached_property
    def flag_counts(self) -> DataFrame:
        """`flag_count` per `txn_id`, pre-aggregated to keep joins to transfers one-to-one."""
        return self.fraud_log.groupBy("txn_id").agg(F.count("*").alias("flag_count"))

    @cached_property
    def marked_transfers(self) -> DataFrame:
        """All transfers with `flag_count` and a `clean_count` of 1 if unflagged, otherwise 0."""
        joined_df = self.transfers.join(self.flag_counts, "txn_id", "left").fillna(
            0, "flag_count"
        )
        return joined_df.withColumn("clean_count", F.expr("int(flag_count = 0)"))

    @cached_property
    def flagged_transfers(self) -> DataFrame:
        """One row per flagged transfer, with its `flag_count`."""
        return self.transfers.join(self.flag_counts, "txn_id")

    def sifted_flagged_transfers(self) -> DataFrame:
        """Compute `flagged_transfers`, using a Bloom filter to shuffle fewer clean transfers."""
        candidates_df = bloom_prefilter(self.transfers, self.fraud_log, "txn_id")
        return candidates_df.join(self.flag_counts, "txn_id")

    @cached_property
    def flagged_senders(self) -> DataFrame:
        """The senders of flagged transfers, with their total `flag_count`."""
        return self.flagged_transfers.groupBy(SENDER).agg(
            F.sum("flag_count").alias("flag_count")
        )

    @cached_property
    def sent_transfers(self) -> DataFrame:
        """Each transfer's id, sender, amount and time, for per-sender aggregates. See `staged`."""
        return self.transfers.select("txn_id", SENDER, "amount", "txn_time")

    @cached_property
    def amount_counts(self) -> DataFrame:
        """`txn_count` per sender and amount."""
        return self.sent_transfers.groupBy(SENDER, "amount").agg(
            F.count("*").alias("txn_count")
        )

    @cached_property
    def repeated_amounts(self) -> DataFrame:
        """The rows of `amount_counts` with a `txn_count` greater than 1."""
        return self.amount_counts.filter("txn_count > 1")

    @cached_property
    def sender_activity(self) -> DataFrame:
        """Transfer count, total and minimum amount, and first and last timestamp per sender."""
        return self.sent_transfers.groupBy(SENDER).agg(
            F.count("*").alias("txn_count"),
            F.sum("amount").alias("total_amount"),
            F.min("amount").alias("min_amount"),
            F.min("txn_time").alias("first_txn"),
            F.max("txn_time").alias("last_txn"),
        )

    @cached_property
    def weighted_transfers(self) -> DataFrame:
        """Transfers with `flag_count` and `clean_count` as weights for flagged and clean totals.

        Only weighted sums of transfer columns are valid on this DataFrame. See `staged`.
        """
        return self.marked_transfers

    @cached_property
    def weighted_sent(self) -> DataFrame:
        """`weighted_transfers` with the `sent_transfers` columns, for per-sender weighted sums."""
        columns = self.sent_transfers.columns
        return self.weighted_transfers.select(*columns, "flag_count", "clean_count")

    @cached_property
    def sender_records(self) -> DataFrame:
        """The `flagged_and_clean_aggregates` totals per sender."""
        return self.weighted_sent.groupBy(SENDER).agg(*flagged_and_clean_aggregates())

    @cached_property
    def sender_steps(self) -> DataFrame:
        """Each transfer compared with its sender's previous one, ordered by time and `txn_id`.

        `pause` is the gap in microseconds, and `trend` is the sign of the amount change (1, 0, -1).
        Both are null for a sender's first transfer. Null timestamps sort last, with a null `pause`.
        """
        transfers = self.transfers.withColumn("moment", time_sort_key("txn_time"))
        ordering = RangePartitionedOrder(
            transfers, ["moment", "txn_id"], group=[SENDER]
        )
        (prev_micros,), (prev_amount,) = ordering.lags(["moment", "amount"]).values()
        gap_micros = F.unix_micros("txn_time") - prev_micros
        trend = (F.col("amount") > prev_amount).cast("int") - (
            F.col("amount") < prev_amount
        ).cast("int")
        delta_cols = gap_micros.alias("pause"), trend.alias("trend")
        return ordering.rows.select(*self.sent_transfers.columns, *delta_cols)

    @cached_property
    def account_flows(self) -> DataFrame:
        """The `money_flows` totals for each sending or receiving account."""
        return money_flows(self.transfers)

    @cached_property
    def owned_accounts(self) -> DataFrame:
        """Accounts inner-joined to users to add the owner's `name`."""
        user_names_df = self.users.select("user_id", "name")
        return lookup(
            self.accounts, user_names_df, "user_id", "inner", spread_by="account_id"
        )

    def last_id(self, table: Table) -> int:
        """Return the table's maximum key, or 0 if it is empty."""
        return self.last_ids(table)[0]

    def last_ids(self, *tables: Table) -> list[int]:
        """Return the `last_id` of each table using a single query."""
        key_dfs = (
            self.table(table).select(F.col(table.key).alias(table.name))
            for table in tables
        )
        union_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), key_dfs
        )
        (max_keys,) = union_df.agg(*map(F.max, union_df.columns)).collect()
        return [key or 0 for key in max_keys]

    def with_method_type(self, transfers: DataFrame, how: str = "inner") -> DataFrame:
        """Add `method_type` to rows taken from this ledger's transfers."""
        types_df = self.methods.select("payment_id", "method_type")
        return lookup(
            transfers,
            types_df,
            "payment_id",
            how,
            spread_by="txn_id",
            like=self.transfers,
        )

    def with_owner(self, senders_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join account columns and the owner's `name` to a DataFrame with one row per sender."""
        accounts_df = self.owned_accounts.withColumnRenamed("account_id", SENDER)
        return senders_df.join(accounts_df, SENDER, how)

    def staged(self, spark: SparkSession) -> Ledger:
        """Return a copy of the ledger with shared results materialized for reuse across reports.

        Transfers are joined to the fraud log only once. Clean totals count every transfer as clean,
        then subtract the flagged ones through correction rows with a weight of -1.

        `sender_steps` is stored clustered by sender. Per-sender aggregates read from it, so partial
        aggregation combines each sender's rows before the shuffle.
        """
        ledger = Ledger(self._open)

        def stage_property(name: str) -> None:
            setattr(ledger, name, stage(getattr(ledger, name), compact=True))

        def stage_flagged() -> None:
            ledger.flagged_transfers = stage(
                ledger.sifted_flagged_transfers(), compact=True
            )

        def add_weights(transfers: DataFrame) -> DataFrame:
            baseline_df = transfers.selectExpr(
                "*", "0L AS flag_count", "1 AS clean_count"
            )
            corrections_df = ledger.flagged_transfers.selectExpr(
                "*", "-1 AS clean_count"
            )
            return baseline_df.union(corrections_df.select(*baseline_df.columns))

        independent_properties = ("sender_steps", "account_flows", "owned_accounts")
        run_in_parallel(
            spark,
            [
                stage_flagged,
                *(partial(stage_property, name) for name in independent_properties),
            ],
        )
        ledger.sent_transfers = ledger.sender_steps.select(
            *ledger.sent_transfers.columns
        )
        ledger.weighted_transfers = add_weights(ledger.transfers)
        ledger.weighted_sent = add_weights(ledger.sent_transfers)
        sender_properties = (
            "sender_activity",
            "sender_records",
            "repeated_amounts",
            "flagged_senders",
        )
        run_in_parallel(
            spark, [partial(stage_property, name) for name in sender_properties]
        )
        return ledger


def flagged_and_clean_aggregates() -> list[Column]:
    """Return aggregates over weighted transfers. Flagged totals count a transfer once per flag."""

    def sum_weighted_amount(weight_col: str) -> Column:
        return total(
            F.when(F.col(weight_col) != 0, F.col("amount") * F.col(weight_col))
        )

    return [
        F.sum("flag_count").alias("flag_count"),
        sum_weighted_amount("flag_count").alias("flagged_amount"),
        F.sum("clean_count").alias("clean_count"),
        sum_weighted_amount("clean_count").alias("clean_amount"),
    ]

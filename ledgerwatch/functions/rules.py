"""Fraud rules, defined as predicates on a transfer joined to its sender and payment method."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.functions.money import Amount
from ledgerwatch.schema import BLOCKED, INACTIVE

# Reasons written to the fraud log, in rule order. They serve as rule identifiers, so they stay the
# same when a limit is overridden.
UPI_REASON = "UPI > 1 Lakh"
CARD_REASON = "Card > 10 Lakh"
NET_BANKING_REASON = "Net Banking > 18 Lakh"
WALLET_REASON = "Wallet > 10K"
BLOCKED_SENDER_REASON = "Blocked account used"
INACTIVE_METHOD_REASON = "Inactive payment method"


class Rule(NamedTuple):
    """A fraud rule: the reason for flagging a transfer and the predicate that triggers it.

    The predicate may use the transfer's columns, the sender's `account_status`, and the method's
    `method_type` and `payment_status`. A null result does not trigger the rule.
    """

    reason: str
    fires: Column


class AmountLimit(NamedTuple):
    """The amount threshold above which transfers of the given payment method types are flagged."""

    reason: str
    method_types: tuple[str, ...]
    amount: Amount

    def applies(self) -> Column:
        return F.col("method_type").isin(*self.method_types)

    def rule(self) -> Rule:
        return Rule(self.reason, self.applies() & (F.col("amount") > self.amount))


@dataclass(frozen=True)
class Limits:
    """The four amount limits, in rupees. An amount equal to its limit is not flagged."""

    upi: Amount = 100_000
    card: Amount = 1_000_000
    net_banking: Amount = 1_800_000
    wallet: Amount = 10_000

    def in_rule_order(self) -> list[AmountLimit]:
        return [
            AmountLimit(UPI_REASON, ("UPI",), self.upi),
            AmountLimit(CARD_REASON, ("CREDIT_CARD", "DEBIT_CARD"), self.card),
            AmountLimit(NET_BANKING_REASON, ("NET_BANKING",), self.net_banking),
            AmountLimit(WALLET_REASON, ("WALLET",), self.wallet),
        ]

    def lowest(self) -> Amount:
        """Return the minimum limit, so scans can skip amounts at or below it before any join."""
        return min(limit.amount for limit in self.in_rule_order())

    def of_method_type(self) -> Column:
        """Return the limit for a row's `method_type`, or null if the type has no limit."""
        limits = self.in_rule_order()
        return F.coalesce(*(F.when(limit.applies(), limit.amount) for limit in limits))


DEFAULT_LIMITS = Limits()


def amount_rules(limits: Limits = DEFAULT_LIMITS) -> list[Rule]:
    """Return the four amount limit rules. A transfer triggers at most one of them."""
    return [limit.rule() for limit in limits.in_rule_order()]


def standard_rules(limits: Limits = DEFAULT_LIMITS) -> list[Rule]:
    """Return all six rules, in the order used to number their flags."""
    return [
        *amount_rules(limits),
        Rule(BLOCKED_SENDER_REASON, F.col("account_status") == BLOCKED),
        Rule(INACTIVE_METHOD_REASON, F.col("payment_status") == INACTIVE),
    ]


def rule_reason_columns(rules: Sequence[Rule]) -> list[Column]:
    """Return one column per rule, containing its reason if triggered and null otherwise."""
    return [F.when(rule.fires, rule.reason) for rule in rules]


def count_triggered_rules(rules: Sequence[Rule]) -> Column:
    """Count the rules triggered by each row."""
    return sum((F.when(rule.fires, 1).otherwise(0) for rule in rules), F.lit(0)).cast(
        "bigint"
    )


def describe_rules(rules: Sequence[Rule]) -> str:
    """Format the rules as a string, used to detect rule changes between runs."""
    return "; ".join(f"{rule.reason} if {rule.fires}" for rule in rules)

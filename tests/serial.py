"""Row-by-row reference implementation of the ledger rules, used to verify the distributed jobs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from datetime import date
from itertools import groupby

from ledgerwatch import Ledger
from tests.builders import read_records
from tests.compare import assert_same_rows

LIMITS = {
    "UPI": (100_000, "UPI > 1 Lakh"),
    "CREDIT_CARD": (1_000_000, "Card > 10 Lakh"),
    "DEBIT_CARD": (1_000_000, "Card > 10 Lakh"),
    "NET_BANKING": (1_800_000, "Net Banking > 18 Lakh"),
    "WALLET": (10_000, "Wallet > 10K"),
}


class SerialLedger:
    def __init__(self, folder: str):
        self.accounts = {
            row["account_id"]: row for row in read_records(folder, "accounts")
        }
        self.methods = {
            row["payment_id"]: row for row in read_records(folder, "payment_methods")
        }
        self.transfers = [
            tuple(row.values()) for row in read_records(folder, "transfers")
        ]
        self.fraud_log = [
            tuple(row.values()) for row in read_records(folder, "fraud_log")
        ]
        self.requests = read_records(folder, "transfer_requests")
        self.decided: dict[int, dict] = {}
        self._last_txn_id = max((row[0] for row in self.transfers), default=0)
        self._last_fraud_id = max((row[0] for row in self.fraud_log), default=0)

    def book(self, requests: list[dict] | None = None) -> list[dict]:
        """Apply unprocessed requests and return them with `outcome`, `txn_id` and `reasons`."""
        results = []
        for request in sorted(
            requests or self.requests, key=lambda row: row["request_id"]
        ):
            if request["request_id"] not in self.decided:
                result = dict(
                    request, outcome=self._outcome(request), txn_id=None, reasons=[]
                )
                if result["outcome"] == "SUCCESS":
                    result["txn_id"], result["reasons"] = self._record(request)
                self.decided[request["request_id"]] = result
                results.append(result)
        return results

    def sweep(self) -> list[int]:
        """Block senders with more than one fraud flag and return the newly blocked account IDs."""
        sender_by_txn = {row[0]: row[1] for row in self.transfers}
        flag_counts = Counter(sender_by_txn[row[1]] for row in self.fraud_log)
        offenders = (
            self.accounts[key] for key, count in flag_counts.items() if count > 1
        )
        newly_blocked = [row for row in offenders if row["account_status"] != "BLOCKED"]
        for row in newly_blocked:
            row["account_status"] = "BLOCKED"
        return [row["account_id"] for row in newly_blocked]

    def close_days(self) -> Iterator[tuple]:
        """For each day, apply its requests, block repeat offenders and yield the control totals."""
        for day, requests in groupby(
            sorted(self.requests, key=_get_request_date), _get_request_date
        ):
            results = self.book(list(requests))
            accepted = [row["amount"] for row in results if row["outcome"] == "SUCCESS"]
            reasons = [reason for row in results for reason in row["reasons"]]
            flag_counts = len(reasons), reasons.count("Blocked account used")
            yield day, len(results), len(accepted), sum(accepted), *flag_counts, len(
                self.sweep()
            )

    def accounts_with_activity(self) -> list[tuple]:
        sent_counts, flag_counts = Counter(), Counter()
        for result in self.decided.values():
            sent_counts[result["sender_account_id"]] += result["outcome"] == "SUCCESS"
            flag_counts[result["sender_account_id"]] += len(result["reasons"])
        return [
            (*row.values(), sent_counts[key], flag_counts[key])
            for key, row in self.accounts.items()
        ]

    def _outcome(self, request: dict) -> str:
        sender = self.accounts.get(request["sender_account_id"])
        receiver = self.accounts.get(request["receiver_account_id"])
        amount = request["amount"]
        if sender is None:
            return "UNKNOWN_SENDER"
        if amount is None:
            return "NULL_AMOUNT"
        if _has_insufficient_balance(sender, amount):
            return "INSUFFICIENT_BALANCE"
        if receiver is None:
            return "UNKNOWN_RECEIVER"
        if (
            amount < 0
            and receiver is not sender
            and _has_insufficient_balance(receiver, -amount)
        ):
            return "RECEIVER_OVERDRAWN"
        return "SUCCESS" if request["payment_id"] in self.methods else "UNKNOWN_METHOD"

    def _record(self, request: dict) -> tuple[int, list[str]]:
        _, sender, receiver, amount, payment_id, request_time = request.values()
        for account_id, delta in ((sender, -amount), (receiver, amount)):
            if self.accounts[account_id]["balance"] is not None:
                self.accounts[account_id]["balance"] += delta
        self._last_txn_id += 1
        txn_id = self._last_txn_id
        self.transfers.append(
            (txn_id, sender, receiver, payment_id, amount, "SUCCESS", request_time)
        )

        method = self.methods[payment_id]
        limit, reason = LIMITS.get(method["method_type"], (amount, None))
        rule_results = {
            reason: amount > limit,
            "Blocked account used": self.accounts[sender]["account_status"]
            == "BLOCKED",
            "Inactive payment method": method["payment_status"] == "INACTIVE",
        }
        reasons = [reason for reason, triggered in rule_results.items() if triggered]
        for reason in reasons:
            self._last_fraud_id += 1
            self.fraud_log.append(
                (self._last_fraud_id, txn_id, reason, request_time, "Pending")
            )
        return txn_id, reasons


def _get_request_date(request: dict) -> date:
    return request["request_time"].date()


def _has_insufficient_balance(account: dict, amount) -> bool:
    return account["balance"] is not None and account["balance"] < amount


def assert_same_ledger(ledger: Ledger, reference: SerialLedger) -> None:
    assert_same_rows(ledger.accounts, reference.accounts.values())
    assert_same_rows(ledger.transfers, reference.transfers)
    assert_same_rows(ledger.fraud_log, reference.fraud_log)

"""Settlement, fraud screening and analytics for a payment ledger, on Spark."""

from ledgerwatch.functions.rules import Limits, Rule
from ledgerwatch.ledger import Ledger
from ledgerwatch.session import get_session
from ledgerwatch.sources.books import Books, open_ledger
from ledgerwatch.sources.output import Output

__all__ = ["Books", "Ledger", "Limits", "Output", "Rule", "get_session", "open_ledger"]

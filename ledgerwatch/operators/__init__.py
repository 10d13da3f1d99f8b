"""DataFrame operators: ledger logic and its skew-resistant join, ordering and graph primitives."""

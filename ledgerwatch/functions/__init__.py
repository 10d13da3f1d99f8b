"""Column expressions: exact money arithmetic, UTC time, table constraints and fraud rules."""

"""Read-only reports on a ledger.

Each report is a function `(spark, source, **thresholds) -> DataFrame`, where `source` is an input
directory, a job's output directory or a `Ledger`. Amounts are signed, string comparisons are exact,
and dates and hours are in UTC. The `sql` directory holds a reference query for each exact report,
which the tests compare against.
"""

"""Test running a corpus operator from the command line."""

from __future__ import annotations

import pyarrow.parquet as pq

from ledgerwatch.llm import __main__ as command_line
from tests.builders import read_records


def test_cli_writes_full_result(spark, sample_dir, output_dir, monkeypatch):
    monkeypatch.setattr(command_line, "get_session", lambda: spark)
    monkeypatch.setattr("sys.argv", ["llm", "fluency_scores", sample_dir, output_dir])
    command_line.main()
    scores = pq.read_table(output_dir)["log_likelihood"].to_pylist()
    assert len(scores) == len(read_records(sample_dir, "documents")) and max(scores) < 0

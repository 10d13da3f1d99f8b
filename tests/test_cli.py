"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from ledgerwatch import Limits, Output, cli
from ledgerwatch.commands import COMMANDS


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    return lambda *args: cli.main(args)


def parse_command_line(line: str):
    return cli.build_parser().parse_args(line.split())


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for name, command in COMMANDS.items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert command.__doc__.split()[0] in capsys.readouterr().out


def test_options_map_to_function_parameters():
    batch_args = parse_command_line(
        "process_batch in out --no-sweep --limits upi=5,wallet=7.5"
    )
    assert (batch_args.sweep, batch_args.limits) == (False, Limits(upi=5, wallet=7.5))
    report_args = parse_command_line(
        "recent_repeat_fraud in --as-of 2025-02-03T04:00 --span 90m"
    )
    assert (report_args.as_of, report_args.span) == (
        datetime(2025, 2, 3, 4),
        timedelta(minutes=90),
    )


@pytest.mark.parametrize(
    "line",
    [
        "process_batch in",
        "detect_fraud in out --limits cash=5",
        "timed_round_trips in --within 5",
    ],
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit, match="2"):
        parse_command_line(line)


def test_job_publishes_to_output_dir(spark, run, messy_dir, output_dir, capsys):
    run("block_fraud_accounts", messy_dir, output_dir, "--max-flags", "1000")
    assert "blocked_by_sweep" in capsys.readouterr().out
    assert Output(spark, output_dir).read("swept_accounts").count() == 0

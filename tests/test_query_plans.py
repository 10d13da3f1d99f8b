"""Physical plan checks for scalability problems that small datasets would not reveal."""

from __future__ import annotations

import re
import shutil

import pytest

from ledgerwatch.commands import COMMANDS
from ledgerwatch.plans.upkeep import export_ledger

REPORTS = [
    name
    for name, command in COMMANDS.items()
    if ".reports." in command.__module__ and not command.__module__.endswith("network")
]


@pytest.fixture
def plan_of(spark, messy_dir, no_broadcast, capsys):
    def explain(report, source=messy_dir) -> str:
        report(spark, source).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_cross_join_forced_broadcast_python_udf_or_single_task_window(
    spark, messy_dir, no_broadcast, side_by_side, capsys, name
):
    side_by_side(lambda name: COMMANDS[name](spark, messy_dir)).explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search("CartesianProduct|Broadcast|EvalPython", plan)
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert all("_range" in window for window in windows) or "WindowGroupLimit" in plan


@pytest.fixture(scope="module")
def exported_dir(spark, messy_dir, tmp_path_factory) -> str:
    export_path = str(tmp_path_factory.mktemp("export") / "ledger")
    export_ledger(spark, messy_dir, export_path)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
    return export_path

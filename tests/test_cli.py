from __future__ import annotations

from datetime import date

import pytest

from chalkline import cli
from tests.support import make_mark, collect_values


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert [name for name in cli.JOBS if name not in help_text] == []


def test_prints_or_saves_result(spark, landed, out, capsys):
    landing_dir = landed(attendance_marks=[make_mark("4711", date(2026, 7, 1), "A")])
    command = ["yesterday_absentees", landing_dir, "--run-date", "2026-07-02"]
    cli.main(command)
    assert "[4711]" in capsys.readouterr().out
    cli.main([*command, "--save", out])
    assert collect_values(spark.read.parquet(out), "n_absent") == [1]

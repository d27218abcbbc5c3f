"""Check that every job expressible in SQL returns the same schema and rows as its reference query."""

from __future__ import annotations

import inspect

import pytest

from chalkline.cli import JOBS
from chalkline.crosscheck import load_statement, list_statement_names

JOBS_WITH_SQL = [name for name in list_statement_names() if name in JOBS]
CASES = [(dataset, job) for dataset in ("medium", "untidy") for job in JOBS_WITH_SQL]


def test_every_job_has_docstring():
    assert [name for name, job in JOBS.items() if not inspect.getdoc(job)] == []

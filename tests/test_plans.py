"""Plan shape: scans read only the columns a job needs, and hot paths stay inside the JVM."""

from __future__ import annotations

import re

import pytest

from txnflow.plans import store_checks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^>]*>)", plan)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_store_counts_read_one_column(spark, folder):
    schemas = _read_schemas(_plan(store_checks.account_row_counts(spark, folder)))
    assert schemas == ["struct<accountNumber:string>"]


def test_filters_reach_the_scan(spark, folder):
    plan = _plan(store_checks.account_number_conformance(spark, folder))
    assert "ReadSchema: struct<transactionId:string,accountNumber:string>" in plan

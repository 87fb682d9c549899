"""Job parameters other than the defaults, checked against brute-force answers in DuckDB."""

from __future__ import annotations

import pytest

from tests.conftest import duckdb_rows
from txnflow.plans import store_checks


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize("k", [1, 3, 1000])
def test_top_k(spark, folder, k):
    got = [(r["rank"], r["accountNumber"], r["rows"]) for r in store_checks.top_accounts(spark, folder, k=k).orderBy("rank").collect()]
    counts = duckdb_rows(
        folder,
        "SELECT accountNumber, count(*) AS n FROM keyed_transactions WHERE accountNumber IS NOT NULL GROUP BY 1 ORDER BY n DESC, accountNumber",
    )
    expected = [(i + 1, r["accountNumber"], r["n"]) for i, r in counts.head(k).iterrows()]
    assert got == expected


@pytest.mark.parametrize("account", ["0002468013", "0002468013 ", "", None, "no-such-account"])
def test_lookup_of_any_account(spark, folder, account):
    got = store_checks.account_purity_check(spark, folder, account).first()
    n = duckdb_rows(folder, "SELECT accountNumber FROM keyed_transactions").accountNumber.tolist().count(account) if account is not None else 0
    assert (got["total"], got["matching"]) == (n, n)

"""Every report against its DuckDB restatement over the same landed tables.

The restatements live beside the operators (``ingot/operators/sql``) and are
written independently of the DataFrame plans. The check runs on the odd tables
(nulls, repeated rows, repeated keys), where the two readings most easily part.
Ordering is ignored; numbers agree to a cent or 1e-6 relative.
"""

from __future__ import annotations

import pytest

from ingot.plans import reports
from ingot.plans.restated import restated_sql
from tests.compare import diff_rows, duck_connection

STATEMENTS = restated_sql()


@pytest.fixture(scope="module")
def odd_connection(odd_dir):
    return duck_connection(odd_dir)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_matches_restatement(spark, odd_dir, odd_connection, name):
    folder, con = odd_dir, odd_connection
    got = [tuple(r) for r in getattr(reports, name)(spark, folder).collect()]
    want = con.execute(STATEMENTS[name]).fetchall()
    assert diff_rows(got, want, rel=1e-6, abs_tol=0.011) == []

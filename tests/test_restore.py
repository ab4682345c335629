"""Restored tables equal the change log's own answer, with any stored states and any loads."""

import pytest

from tests.conftest import duck, rows
from tributary.plans import restore


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job,sql", [(restore.restore_tables, restore.RESTORE_TABLES_SQL), (restore.revenue_restatements, restore.REVENUE_RESTATEMENTS_SQL)])
def test_jobs_equal_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    got, want = job(spark, folder), duck(folder).execute(sql)
    assert got.columns == [d[0] for d in want.description]
    assert rows(got.collect()) == rows(want.fetchall()) != []


def test_restatements_add_up(spark, small):
    out = restore.revenue_restatements(spark, small)
    assert out.where("reported + added - cancelled + changed <> restated").isEmpty()
    assert not out.where("cancelled <> 0").isEmpty() and not out.where("changed <> 0").isEmpty()


def test_month_ends():
    assert [restore.month_of_ms(restore.month_end_ms(m) + d) for m in (202512, 202601) for d in (0, 1)] == [202512, 202601, 202601, 202602]

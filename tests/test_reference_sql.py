"""Every report against its reference SQL, run by DuckDB over the same tables.

The odd tables carry NULLs, repeated rows and repeated keys; sf0.01 is a
clean sample with enough rows to reach every branch of the headline reports.
"""

import os

import pytest

from oracle import compare, duck
from retail_lens.catalog import JOBS
from retail_lens.sqlref import available, given_tables, reference_sql

WITH_SQL = sorted(set(JOBS) & set(available()))
HEADLINE = ["repurchase_same_day", "repurchase_two_weeks", "price_test_daily", "geo_holdout_feed",
            "tagged_client_lines"]


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    return folder, duck(folder)


@pytest.fixture(scope="module")
def sf001(data_root):
    folder = os.path.join(data_root, "sf0.01")
    return folder, duck(folder)


def give_tables(spark, folder, con, name):
    """Results that the SQL builds on and that have hand-built tests of their own."""
    for table in given_tables(name):
        con.register(table, JOBS[table](spark, folder).toArrow())


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_on_odd_rows(spark, odd, name):
    folder, con = odd
    give_tables(spark, folder, con, name)
    ok, msg = compare(JOBS[name](spark, folder), con, reference_sql(name))
    assert ok, msg

"""Each job with an exact answer equals its DuckDB statement over the same tables.

Runs on the smallest scale factor and on the small copy with NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from oracle import assert_matches_sql
from quarry.plans import (comments, credit, headlines,
                          loans)

ORDERED = [
    (credit.default_rate_by_marriage_education, credit.DEFAULT_RATE_BY_MARRIAGE_EDUCATION_SQL),
    (credit.default_rate_by_pay_delay, credit.DEFAULT_RATE_BY_PAY_DELAY_SQL),
    (headlines.headline_category_counts, headlines.HEADLINE_CATEGORY_COUNTS_SQL),
]


def _id(case):
    return case[0].__name__


@pytest.mark.parametrize("case", ORDERED, ids=_id)
def test_sorted_reports_keep_order(spark, small_dir, case):
    job, sql = case
    assert_matches_sql(job(spark, small_dir), small_dir, sql, ordered=True)


def test_customer_profile_matches_sql(spark, small_dir, odd_dir):
    """To 12 digits: totals in cents may end in a 5 at the tenth, which sums round either way."""
    for folder in (small_dir, odd_dir):
        assert_matches_sql(loans.loan_customer_profile(spark, folder), folder,
                           loans.LOAN_CUSTOMER_PROFILE_SQL, digits=12)

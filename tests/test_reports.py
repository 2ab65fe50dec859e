"""Reports on skew and on spellings of accounts against their SQL."""

from __future__ import annotations

import pytest

from tessera.plans import accounts, campaigns
from tests.oracle import assert_same_rows

JOBS = [
    (campaigns.campaign_skew_report, campaigns.CAMPAIGN_SKEW_REPORT_SQL),
    (accounts.account_spelling_variants, accounts.ACCOUNT_SPELLING_VARIANTS_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS)
def test_reports_match_their_sql(spark, sf001, odd, duck001, duck_odd, job, sql):
    assert_same_rows(job(spark, sf001), duck001, sql)
    assert_same_rows(job(spark, odd), duck_odd, sql)

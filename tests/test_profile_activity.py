"""Profile and activity jobs against their reference SQL on the small tables with dirty rows."""

import pytest

from cardpulse.plans import activity as A
from cardpulse.plans import activity_sql as AQ
from cardpulse.plans import profile as P
from cardpulse.plans import profile_sql as PQ
from tests.conftest import compare_with_sql

CASES = [
    (P.customer_spend_windows, PQ.CUSTOMER_SPEND_WINDOWS_SQL),
    (P.top_mcc_per_customer, PQ.TOP_MCC_PER_CUSTOMER_SQL),
    (P.enrich_profile, PQ.ENRICH_PROFILE_SQL),
    (P.enrich_contact, PQ.ENRICH_CONTACT_SQL),
    (P.profile_counts, PQ.PROFILE_COUNTS_SQL),
    (P.profile_marginals, PQ.PROFILE_MARGINALS_SQL),
    (P.segment_lift_report, PQ.SEGMENT_LIFT_REPORT_SQL),
    (A.latest_delinquency, AQ.LATEST_DELINQUENCY_SQL),
    (A.asof_delinquency, AQ.ASOF_DELINQUENCY_SQL),
    (A.purchase_gaps, AQ.PURCHASE_GAPS_SQL),
    (A.month_to_date_curve, AQ.MONTH_TO_DATE_CURVE_SQL),
    (A.late_arrival_report, AQ.LATE_ARRIVAL_REPORT_SQL),
    (A.mcc_month_share, AQ.MCC_MONTH_SHARE_SQL),
    (A.daily_spend_series, AQ.DAILY_SPEND_SERIES_SQL),
    (A.top_merchants, AQ.TOP_MERCHANTS_SQL),
    (A.merchant_word_counts, AQ.MERCHANT_WORD_COUNTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, odd_root, fn, sql):
    compare_with_sql(fn(spark, odd_root), sql, odd_root)

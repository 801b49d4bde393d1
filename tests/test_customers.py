"""Customer, contact and band reports against their reference SQL on the small dirty tables, and model reports by their sums."""

import math

import pytest

from cardpulse.plans import campaign, contacts, customers, distribution, profile
from cardpulse.plans import customers_sql as Q
from cardpulse.plans.sql_common import CURRENT_TX_CTE
from tests.conftest import compare_with_sql, duck_for

CASES = [
    (customers.weekly_customer_flow, Q.WEEKLY_CUSTOMER_FLOW_SQL),
    (customers.acquisition_cohort_value, Q.ACQUISITION_COHORT_VALUE_SQL),
    (customers.delinquency_roll_rates, Q.DELINQUENCY_ROLL_RATES_SQL),
    (customers.nearest_date_merge, Q.NEAREST_DATE_MERGE_SQL),
    (contacts.campaign_contamination, Q.CAMPAIGN_CONTAMINATION_SQL),
    (contacts.campaign_contact_list, Q.CAMPAIGN_CONTACT_LIST_SQL),
    (campaign.campaign_band_shift, Q.CAMPAIGN_BAND_SHIFT_SQL),
    (campaign.column_condition_flags, Q.COLUMN_CONDITION_FLAGS_SQL),
    (profile.profile_crosstab, Q.PROFILE_CROSSTAB_SQL),
    (profile.proposal_answer_agreement, Q.PROPOSAL_ANSWER_AGREEMENT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, odd_root, fn, sql):
    compare_with_sql(fn(spark, odd_root), sql, odd_root)


def test_normality_distances(spark, odd_root):
    tx = duck_for(odd_root).execute(f"WITH {CURRENT_TX_CTE} SELECT ds_mcc, vl_real FROM tx WHERE vl_real > 0").df()
    found = {r["ds_mcc"]: r for r in distribution.amount_normality_by_mcc(spark, odd_root).collect()}
    groups = {g if isinstance(g, str) else None: sorted(v["vl_real"]) for g, v in tx.groupby("ds_mcc", dropna=False)}
    assert set(found) == set(groups)
    for g, values in groups.items():
        x = [math.log(v) for v in values]
        n, mean = len(x), sum(x) / len(x)
        std = math.sqrt(sum((v - mean) ** 2 for v in x) / n) if values[0] < values[-1] else 0.0
        r = found[g]
        assert (r["n"], r["mean_log"], r["std_log"]) == (n, pytest.approx(mean), pytest.approx(std))
        if not std:
            assert r["d_less"] is r["d_greater"] is r["p_less"] is None
            continue
        cdf = [math.erfc((mean - v) / std / math.sqrt(2)) / 2 for v in x]
        less = max(f - sum(w < v for w in values) / n for f, v in zip(cdf, values))
        more = max(sum(w <= v for w in values) / n - f for f, v in zip(cdf, values))
        assert (r["d_less"], r["d_greater"], r["p_less"]) == tuple(map(pytest.approx, (less, more, math.exp(-2 * n * less ** 2))))

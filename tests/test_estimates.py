"""Check that approximate jobs match exact results within their stated error bounds."""

import numpy as np
import pytest
from framecast.plans.insights.demand_patterns import (
    approx_demand_quantiles,
    bootstrap_mean_intervals,
)
from tests.support import run_sql_file


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    totals = run_sql_file(data_dir, "stream_monthly_demand").to_pandas()
    rows = approx_demand_quantiles(spark, data_dir).collect()
    assert len(rows) == 3 * totals.region_code.nunique()
    for region, percentile, count, estimate in rows:
        values = np.sort(totals.demand[totals.region_code == region])
        ranks = np.flatnonzero(values == estimate) + 1
        assert count == len(values)
        assert np.abs(ranks - percentile / 100 * count).min() <= 0.001 * count + 1

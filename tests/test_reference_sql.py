"""Every job with reference SQL returns exactly the rows its SQL states."""

import pytest

from touchline import jobs
from touchline.jobs import reference_sql
from tests.conftest import assert_same_rows, duck

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf001, name):
    con = duck(sf001)
    expected = con.execute(reference_sql()[name])
    got = getattr(jobs, name)(spark, sf001)
    assert_same_rows(got, expected)


@pytest.mark.parametrize("name", ["results_load", "match_info_load", "team_info_load", "team_form",
                                  "match_features", "season_totals", "ratings_load",
                                  "rest_days", "referee_home_bias", "win_factors"])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    con = duck(odd_dir)
    expected = con.execute(reference_sql()[name])
    got = getattr(jobs, name)(spark, odd_dir)
    assert_same_rows(got, expected)

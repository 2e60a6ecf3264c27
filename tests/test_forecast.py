from datetime import date, timedelta

import pytest

from conftest import data_dir, duck_rows, rows_of
from jobsight.operators import forecast
from jobsight.operators.closing import TIME_TO_CLOSE_SQL
from jobsight.plans import market

MONDAY = date(2026, 1, 5)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_time_to_close_matches_a_comparison_of_all_postings(spark, scale):
    found = market.time_to_close(spark, data_dir(scale))
    assert rows_of(found) == duck_rows(TIME_TO_CLOSE_SQL, data_dir(scale))


def _weeks(spark, demand, weeks):
    """First crawls over ``weeks`` whole weeks between two broken ones; ``demand`` gives each week's postings per skill."""
    rows = [(MONDAY, "edge"), (MONDAY + timedelta(weeks=weeks + 1), "edge")]
    for i in range(weeks):
        rows += [(MONDAY + timedelta(weeks=i + 1), f"{skill}, {skill.upper()}") for skill, n in demand.items() for _ in range(n(i))]
    return spark.createDataFrame(rows, "week date, Skills string")


@pytest.mark.parametrize("weeks", [8, 20])
def test_steady_rise_is_followed_and_levels_are_kept(spark, weeks):
    demand = {"rising": lambda i: 3 + 2 * i, "flat": lambda i: 6, "gone": lambda i: 5 * (i == 0)}
    rows = forecast.forecast_demand(_weeks(spark, demand, weeks)).collect()
    assert len(rows) == 8 * len(demand)
    for r in rows:
        i = (r.week - MONDAY).days // 7 - 1
        assert (r.demand is None) == (i >= weeks) and weeks - 4 <= i < weeks + 4 and r.forecast >= 0
        if r.demand is not None:
            assert r.demand == demand[r.Skills](i)
        if r.Skills != "gone":
            assert r.forecast == pytest.approx(demand[r.Skills](i))


def test_too_few_weeks_or_no_postings_give_no_forecast(spark):
    new = _weeks(spark, {"flat": lambda i: 6}, 7)
    assert forecast.forecast_demand(new).collect() == []
    assert forecast.forecast_demand(new.limit(0)).collect() == []


def test_forecasts_are_about_as_good_as_the_repeated_mean(spark, tmp_path):
    rows = market.forecast_skill_demand(spark, data_dir("sf0.01"), out_dir=str(tmp_path)).collect()
    assert rows and len({(r.Skills, r.week) for r in rows}) == len(rows)
    errors = spark.read.parquet(f"{tmp_path}/errors").first()
    assert errors.tokens >= 20 and errors.forecast_error <= 1.1 * errors.repeated_mean_error

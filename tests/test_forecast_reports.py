"""Backtests and separate models by category: earlier lines and other categories' lines only."""

import datetime as dt

import numpy as np
import pytest
from cargolens.plans import demand
from cargolens.sources.feed import FEED_COLUMNS, FEED_SCHEMA

START = dt.date(2023, 1, 1)
FAST = {"maxIter": 3, "maxDepth": 2}


def write_feed(spark, folder, quantity, days=200, categories=("Kayaks", "Tents")):
    """An export made up for a test: one line for each category and day; None leaves the day out."""
    rows = []
    for at in range(days):
        for category in categories:
            if (units := quantity(category, at)) is not None:
                row = {"order_date": str(START + dt.timedelta(at)), "revenue": "5", "unit_price": "5", "discount_percent": "0",
                       "product_category": category, "quantity": str(units), "order_id": "1", "order_item_id": f"{category}{at}"}
                rows.append(tuple(row.get(c) for c in FEED_COLUMNS))
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(2).write.parquet(f"{folder}/order_feed.parquet")
    return str(folder)


def weekly(category, at):
    return 10 + at % 7 * 3 + (category == "Tents")


def test_later_lines_never_change_a_backtest(spark, tmp_path):
    last = 199
    plain = demand.forecast_backtest(spark, write_feed(spark, tmp_path / "a", weekly), params=FAST).collect()
    got = {(r.series, (r.cutoff - START).days): r for r in plain}
    assert set(got) == {(s, last - back) for s in ("ALL", "Kayaks", "Tents") for back in (90, 60, 30)}
    for r in plain:
        assert r.n_days == 30 and r.naive_mae == 0  # demand repeats by week
        assert r.rmse >= r.mae - 1e-9 and r.mae >= abs(r.bias) - 1e-9
    # Other demand after the second cutoff, and days without lines: forecasts at the first two cutoffs stay.
    def changed(category, at):
        return weekly(category, at) if at <= last - 60 or at == last else None if at % 2 else 0

    other = {(r.series, (r.cutoff - START).days): r for r in demand.forecast_backtest(spark, write_feed(spark, tmp_path / "b", changed), params=FAST).collect()}
    for name in ("ALL", "Kayaks", "Tents"):
        assert tuple(other[name, last - 90]) == tuple(got[name, last - 90])
        late = other[name, last - 60]
        assert late.n_days == 15 and late.bias > 5  # the forecast didn't know that demand would end


def test_no_lines_to_look_back_on(spark, tmp_path):
    assert demand.forecast_backtest(spark, write_feed(spark, tmp_path, weekly, days=20), params=FAST).count() == 0


def test_each_category_has_a_model_of_its_own(spark, tmp_path):
    def run(folder, tents):
        path = write_feed(spark, tmp_path / folder, lambda c, at: weekly(c, at) if c != "Tents" else tents(at))
        return {r.series: r for r in demand.category_forecast_report(spark, path, horizon_days=14, rounds=60).collect()}

    got = run("a", lambda at: weekly("Tents", at))
    assert set(got) == {"ALL", "Kayaks", "Tents"}
    for r in got.values():
        assert (r.horizon_days, r.n_test) == (14, 35)  # a fifth of the 172 days after the first 28
        assert r.total_predicted_demand == pytest.approx(14 * r.avg_predicted_demand) and r.peak_demand >= r.avg_predicted_demand >= 0
        assert START + dt.timedelta(200) <= r.peak_date <= START + dt.timedelta(213)
        assert r.r2 > 0.5 and np.isfinite([r.mae, r.rmse, r.mape]).all()
    # Tents without demand on most days, and too few days for a model.
    changed = run("b", lambda at: 1 if at % 7 == 0 and at < 190 else None)
    assert set(changed) == {"ALL", "Kayaks"} and tuple(changed["Kayaks"]) == tuple(got["Kayaks"])

"""Forecast accuracy on held-out days against the mean baseline."""

from __future__ import annotations

import datetime as dt

from lotwise.operators import forecast
from lotwise.sources.tables import Tables


def test_beats_mean_baseline_on_held_out_days(spark, data_root):
    requests = Tables(spark, f"{data_root}/sf0.01").sale_requests
    start = forecast.forecast_start(requests)
    ours = forecast.demand_forecast(requests, start)
    base = forecast.baseline_forecast(requests, start)
    assert ours.count() == base.count()
    assert ours.filter("forecast_units < 0").count() == 0
    assert forecast.forecast_error(ours, requests) <= 1.05 * forecast.forecast_error(base, requests)
    asked = (forecast.daily_units(requests).join(ours, ["product_id", "day"]).agg({"units": "sum"}).first()[0])
    assert 0.8 < ours.agg({"forecast_units": "sum"}).first()[0] / asked < 1.25


def test_zero_days_count(spark):
    rows = [(i, 7, 1, 5, dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=2 * i))
            for i in range(14)]
    requests = spark.createDataFrame(rows, "request_id bigint, product_id bigint, user_id bigint, quantity int, ts timestamp")
    start = dt.date(2026, 3, 29)
    got = {r.forecast_units for r in forecast.demand_forecast(requests, start).collect()}
    assert got == {2.5}

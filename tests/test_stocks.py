"""Price forecasts on made-up closes."""

import datetime
import math

import pandas as pd
import pytest

from cardpulse.plans.stocks import stock_price_sequence_forecast

DAY = datetime.date(2024, 5, 1)


def forecast(spark, folder, closes):
    """Result by ticker for made-up ``closes`` (ticker to its closes on consecutive days)."""
    rows = [(t, DAY + datetime.timedelta(k), c) for t, own in closes.items() for k, c in enumerate(own)]
    spark.createDataFrame(rows, "ticker string, trade_date date, vl_close double").write.parquet(f"{folder}/stock_prices.parquet")
    return {r["ticker"]: r for r in stock_price_sequence_forecast(spark, str(folder), "2024-07-01").collect()}


def wave(n, size=1.0):
    return [size * (20 + math.sin(k / 4)) for k in range(n)]


def test_errors_and_next_close(spark, tmp_path):
    found = forecast(spark, tmp_path, {"WAVE": wave(90), "DEAR": wave(90, 100.0), "SHORT": [5.0] * 9, "NONE": [None, 0.0, math.nan]})
    w, n = found["WAVE"], 90 - 61  # 61 days lie before July
    assert w["test_days"] == n
    assert w["rmse"] ** 2 == pytest.approx(w["mse"])
    y = pd.Series(wave(90))
    assert w["naive_mape"] == pytest.approx(((y.diff().abs() / y)[61:] * 100).mean())
    assert w["mape"] < 0.5 * w["naive_mape"]  # a wave goes on as it began, which the previous close can't tell
    assert w["next_close"] == pytest.approx(wave(91)[-1], rel=0.01)
    assert found["DEAR"]["mape"] == pytest.approx(w["mape"])
    for t in ("SHORT", "NONE"):
        assert tuple(found[t])[1:] == (0, None, None, None, None, None)


def test_later_closes_teach_nothing(spark, tmp_path):
    """A close from the test period changes neither the model nor the predictions made before it."""
    a = forecast(spark, tmp_path / "a", {"WAVE": wave(62), "OTHER": wave(90)})
    b = forecast(spark, tmp_path / "b", {"WAVE": wave(62), "OTHER": wave(61) + [70.0] * 29})
    assert a["WAVE"]["mse"] == pytest.approx(b["WAVE"]["mse"])


def test_without_history_the_last_close_is_the_forecast(spark, tmp_path):
    found = forecast(spark, tmp_path, {"NEW": [None] * 70 + wave(12)})
    assert found["NEW"]["test_days"] == 2
    assert found["NEW"]["mape"] == pytest.approx(found["NEW"]["naive_mape"])
    assert found["NEW"]["next_close"] == pytest.approx(wave(12)[-1])

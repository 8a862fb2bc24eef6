"""The volume forecast on a hand-made counts table: hour-of-day means scaled by the last day."""

import datetime as dt

import pytest

from poststream.operators.models import volume_forecast


def test_forecast_next_day(spark):
    # Made-up counts: three days, hour h has h+1 posts on day 1 and 2, twice that on day 3.
    rows = []
    for d in range(3):
        for h in range(24):
            n = (h + 1) * (2 if d == 2 else 1)
            rows.append((dt.datetime(2026, 3, 1 + d, h, 0, tzinfo=dt.timezone.utc), n))
    counts = spark.createDataFrame(rows, "minute timestamp, num_tweets long")
    out = sorted(volume_forecast(counts).collect(), key=lambda r: r.hour)
    assert len(out) == 24
    assert out[0].hour.replace(tzinfo=None) == dt.datetime(2026, 3, 4, 0, 0)
    daily = [sum(range(1, 25)), sum(range(1, 25)), 2 * sum(range(1, 25))]
    level = daily[-1] / (sum(daily) / 3)
    for r in out:
        h = r.hour.hour
        assert r.forecast_posts == pytest.approx((h + 1) * 4 / 3 * level)
        assert r.history_days == 3
    assert all(r.forecast_posts >= 0 for r in out)


def test_part_day_at_the_end_does_not_lower_the_forecast(spark):
    # Made-up counts: 60 posts in every hour, ending one hour into the fourth day.
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    counts = spark.createDataFrame([(start + dt.timedelta(hours=h), 60) for h in range(73)], "minute timestamp, num_tweets long")
    assert {round(r.forecast_posts, 6) for r in volume_forecast(counts).collect()} == {60.0}

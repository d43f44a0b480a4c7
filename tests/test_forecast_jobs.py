"""Publishing revenue models, the daily revenue job, retraining and errors by days ahead."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardcast import settings
from wardcast.operators.features import features_as_of, volume_features
from wardcast.operators.revenue import revenue_panel
from wardcast.plans.arrivals import arrival_series
from wardcast.plans.calendar_weather import daily_weather, holidays, volume_matrix
from wardcast.sources.tables import read_table

NOW = dt.datetime(2026, 4, 15, 6, 0)


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


def test_features_by_days_ahead_equal_those_of_a_cut_history(spark, base):
    history = arrival_series(read_table(spark, base, "arrivals"))
    last = history.agg(F.max("date")).first()[0]
    first_origin = last - dt.timedelta(10)
    facilities, weather, days = read_table(spark, base, "facilities"), daily_weather(spark, base), holidays(spark, base)
    columns = ["facility_id", "date", *settings.VOLUME_FEATURES_V2]
    got = features_as_of(volume_matrix(spark, base, history, horizon=0), first_origin).select("origin", *columns).collect()
    assert len({r.origin for r in got}) == 11
    for back in (0, 4, 10):
        origin = last - dt.timedelta(back)
        cut = volume_features(history.where(F.col("date") < F.lit(origin)), facilities, weather, days).where(F.col("date").between(origin, last))
        want = sorted(map(tuple, cut.select(*columns).collect()), key=lambda r: r[:2])
        assert sorted((tuple(r)[1:] for r in got if r.origin == origin), key=lambda r: r[:2]) == want

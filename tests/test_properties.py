"""Generated-data checks of windows, quantiles and roll-ups against pandas."""

import datetime as dt
import math

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hazcast.operators import series as S
from hazcast.operators import storms as T

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

rain = st.one_of(st.none(), st.just(float("nan")),
                 st.floats(min_value=0, max_value=500, allow_nan=False, width=32))
series_rows = st.lists(st.tuples(st.sampled_from(["A", "B", "Ċ"]), st.integers(0, 60), rain),
                       min_size=1, max_size=80)


def _frame(spark, rows):
    base = dt.date(2023, 12, 1)
    data = [(r, base + dt.timedelta(days=d), v) for r, d, v in rows]
    return spark.createDataFrame(data, "region string, obs_date date, rainfall_mm double")


def _pandas_series(rows):
    base = dt.date(2023, 12, 1)
    df = pd.DataFrame([(r, base + dt.timedelta(days=d), v) for r, d, v in rows],
                      columns=["region", "obs_date", "rainfall_mm"])
    df["rainfall_mm"] = df["rainfall_mm"].astype(float)
    # Keep one value per region-day; generated repeats may disagree, so take the largest.
    return (df.groupby(["region", "obs_date"], as_index=False)["rainfall_mm"].max()
            .sort_values(["region", "obs_date"]))


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not math.isnan(b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(rows=series_rows)
def test_trailing_sums_match_pandas_rolling(spark, rows):
    expected = _pandas_series(rows)
    got = S.trailing_sums(S.daily_series(_frame(spark, rows), check_conflicts=False)).collect()
    got = {(r.region, r.obs_date): r for r in got}
    for region, part in expected.groupby("region"):
        for n in (3, 7, 10):
            roll = part["rainfall_mm"].rolling(n, min_periods=1).sum()
            counts = part["rainfall_mm"].rolling(n, min_periods=1).count()
            for d, v, c in zip(part["obs_date"], roll, counts):
                want = v if c > 0 else None
                assert _close(getattr(got[(region, d)], f"rain_{n}d"), want)


@SETTINGS
@given(rows=series_rows)
def test_quantile_labels_match_pandas(spark, rows):
    expected = _pandas_series(rows)
    got = {(r.region, r.obs_date): r
           for r in S.label_by_quantile(
               S.trailing_sums(S.daily_series(_frame(spark, rows), check_conflicts=False),
                               widths=(7,))).collect()}
    for region, part in expected.groupby("region"):
        r7 = part["rainfall_mm"].rolling(7, min_periods=1).sum()
        r7[part["rainfall_mm"].rolling(7, min_periods=1).count() == 0] = np.nan
        q = r7.dropna().quantile(0.9) if r7.notna().any() else None
        for d, v in zip(part["obs_date"], r7):
            row = got[(region, d)]
            assert _close(row.threshold, q)
            assert row.flooded == (1 if (q is not None and not math.isnan(v) and v >= q) else 0) \
                or math.isclose(v, q, rel_tol=1e-12)


@SETTINGS
@given(rows=series_rows)
def test_monthly_totals_match_pandas(spark, rows):
    expected = _pandas_series(rows)
    expected["month_start"] = [d.replace(day=1) for d in expected["obs_date"]]
    want = expected.groupby(["region", "month_start"]).agg(
        rainfall_mm=("rainfall_mm", lambda s: s.sum(min_count=0)), n_days=("obs_date", "count"))
    got = {(r.region, r.month_start): r
           for r in S.monthly_totals(S.daily_series(_frame(spark, rows), check_conflicts=False)).collect()}
    assert len(got) == len(want)
    for (region, month), row in want.iterrows():
        assert _close(got[(region, month)].rainfall_mm, row["rainfall_mm"])
        assert got[(region, month)].n_days == row["n_days"]


text_number = st.one_of(st.sampled_from([" ", "kts", "NaN", "1d", "", "hPa"]),
                        st.integers(0, 1100).map(str), st.integers(0, 1100).map(lambda i: f" {i}.5"))
fix_rows = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 23), text_number, text_number),
                    min_size=1, max_size=30)


@SETTINGS
@given(rows=fix_rows)
def test_daily_storm_summary_matches_pandas(spark, rows):
    data = [("s", f"2024-05-0{1 + d} {h:02d}:00:00", "15", "75", w, p, "NI") for d, h, w, p in rows]
    raw = spark.createDataFrame(data, "sid string, iso_time string, lat string, lon string, "
                                      "wmo_wind string, wmo_pres string, basin string")
    got = {r.obs_date: r for r in T.daily_summary(T.clean_fixes(raw)).collect()}

    def num(text, default):
        t = text.strip()
        try:
            return float(t) if t and all(c.isdigit() or c == "." for c in t) else default
        except ValueError:
            return default

    df = pd.DataFrame([(dt.date(2024, 5, 1 + d), num(w, 0.0), num(p, 1013.0)) for d, _, w, p in rows],
                      columns=["obs_date", "wind", "pressure"])
    want = df.groupby("obs_date").agg(wind=("wind", "max"), pressure=("pressure", "max"),
                                      n=("wind", "size"))
    assert set(got) == set(want.index)
    for d, row in want.iterrows():
        assert (got[d].wind, got[d].pressure, got[d].n_fixes) == (row["wind"], row["pressure"], row["n"])

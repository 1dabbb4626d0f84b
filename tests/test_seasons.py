"""Yield estimates against a plain fit per year."""

from __future__ import annotations

import numpy as np

from agroclimate.plans import seasons


def test_each_year_is_estimated_from_the_others(spark):
    random = np.random.default_rng(1)
    weather = random.normal(size=(14, 3)) * [30, 20, 900]
    years = np.arange(2000, 2014)
    values = 100 + 2.5 * (years - 2000) + weather @ [0.3, -0.2, 0.01] + random.normal(size=14)
    values[[3, 9]] = np.nan
    rows = [(int(y), None if np.isnan(v) else float(v), *map(float, w)) for y, v, w in zip(years, values, weather)]
    table = spark.createDataFrame(rows, "year int, corn_yield double, avg_max_temp double, avg_min_temp double, total_precipitation double")
    got = {r.year: r for r in seasons.forecast(table).collect()}
    design = np.column_stack([np.ones(14), years - 2000, weather])
    for i, year in enumerate(years.tolist()):
        use = ~np.isnan(values) & (years != year)
        want = design[i] @ np.linalg.lstsq(design[use], values[use])[0]
        assert got[year].fitted_years == use.sum() and np.isclose(got[year].expected_yield, want)


def test_no_estimate_without_enough_independent_years(spark):
    columns = "year int, corn_yield double, avg_max_temp double, avg_min_temp double, total_precipitation double"
    few = [(2000 + i, 1.0 * i, i % 3 * 1.0, i % 5 * 1.0, i % 7 * 1.0) for i in range(10)]
    constant = [(2000 + i, 1.0 * i, 7.3, i % 5 * 1.0, i % 7 * 1.0) for i in range(20)]
    for rows in (few, constant, []):
        assert [r.expected_yield for r in seasons.forecast(spark.createDataFrame(rows, columns)).collect()] == [None] * len(rows)

"""Merged monthly summaries against exact figures of all applications."""

import bisect
import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from ledgerlens.operators import application_summaries as summaries
from ledgerlens.operators.applications import parse_applications
from ledgerlens.plans.warehouse_jobs import new_warehouse
from ledgerlens.sources.tables import read_applications_raw

JANUARY, FEBRUARY = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
EPOCH = dt.datetime(1970, 1, 1)


def exact_values(apps, first, last):
    """Distinct ids and the sorted values of each measure, in plain Python."""
    ids, values = set(), {m: [] for m in summaries.MEASURES}
    for a in apps:
        if a.application_date is None or not first <= a.application_date.date().replace(day=1) <= last:
            continue
        ids.add(a.id)
        values["application_date"].append((a.application_date - EPOCH) / dt.timedelta(days=1))
        if a.contracts:
            values["number_of_contracts"].append(len(a.contracts))
        for c in a.contracts or []:
            for m in ("summa", "loan_summa"):
                if c[m] is not None:
                    values[m].append(c[m])
    return len(ids), {m: sorted(v) for m, v in values.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiles_from_several_loads(spark, data_root, folder):
    apps = parse_applications(read_applications_raw(spark, f"{data_root}/{folder}"))
    target = new_warehouse(spark), "summaries"
    for part in range(3):
        assert summaries.add_applications(apps.where(F.abs(F.hash("id")) % 3 == part), *target, f"load {part}")
    assert not summaries.add_applications(apps, *target, "load 1")
    periods = [(JANUARY, JANUARY), (FEBRUARY, FEBRUARY), (JANUARY, FEBRUARY)]
    got = summaries.profile_periods(spark, *target, periods).collect()
    assert len(got) == 12
    everything = apps.collect()
    exact = {p: exact_values(everything, *p) for p in periods}
    for row in got:
        ids, measures = exact[row.first_month, row.last_month]
        values = measures[row.measure]
        n = len(values)
        assert n > 0 and row["count"] == n and (row["min"], row["max"]) == pytest.approx((values[0], values[-1]), abs=1e-9)
        assert row["mean"] == pytest.approx(sum(values) / n) and abs(row.applications - ids) <= 0.05 * ids
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            left, right = bisect.bisect_left(values, row[name] - 1e-9), bisect.bisect_right(values, row[name] + 1e-9) - 1
            assert left <= right, "a quartile is one of the values"
            assert left - 1 - 0.01 * n <= p * (n - 1) <= right + 1 + 0.01 * n


def test_months_without_values(spark):
    apps = spark.createDataFrame([(1, dt.datetime(2024, 1, 5), None), (2, None, None)],
                                 "id long, application_date timestamp_ntz, contracts array<struct<summa:double,loan_summa:double>>")
    target = new_warehouse(spark), "summaries"
    summaries.add_applications(apps, *target, "only")
    got = {(r.first_month, r.measure): tuple(r)[3:] for r in summaries.profile_periods(
        spark, *target, [(JANUARY, JANUARY), (FEBRUARY, FEBRUARY)]).collect()}
    day = 19727.0
    assert got[JANUARY, "application_date"] == (1, 1, day, day, day, day, day, day)
    assert got[JANUARY, "summa"] == (1, 0, None, None, None, None, None, None)
    assert got[FEBRUARY, "application_date"] == (0, 0, None, None, None, None, None, None)
    assert rows_of(spark.table("`%s`.`%s`" % target).select("month").distinct()) == [(JANUARY,)]

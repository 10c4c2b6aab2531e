"""Times and days counted as bits, on rows made up for the test."""

import datetime as dt

from footfall.operators import network, quality
from footfall.schema import COUNTS
from tests.test_requests import groupings

START = dt.datetime(2021, 12, 31, 23)


def counts(spark, rows):
    return spark.createDataFrame([(s, a, "C", 1.0, 1.0, START + dt.timedelta(minutes=m), 2, v) for s, a, m, v in rows], COUNTS)


def test_coverage_counts_distinct_times_by_day(spark):
    day = 24 * 60
    # A repeated hour, two times within one hour, a half minute and a day without rows.
    rows = counts(spark, [(1, "P", 0, 1.0), (1, "P", 0, None), (1, "P", 60, 2.0), (1, "P", 60.5, 2.0), (1, "P", 75, 2.0), (1, "P", 120, 2.0), (1, "P", 3 * day, None)])
    found = quality.site_coverage(rows)
    got = found.first()
    assert (got.hours, got.days_with_data, got.missing_days, got.null_volumes, got.rows) == (6, 3, 1, 2, 7)
    assert (got.first_ts, got.last_ts) == (START, START + dt.timedelta(days=3))
    assert not any("ts" in keys for keys in groupings(found))


def test_hour_profile_of_groups_counts_shared_hours_once(spark):
    hour, day = 60, 24 * 60
    rows = counts(spark, [(1, "P", 0, 4.0), (1, "P", 0, 1.0), (2, "Q", 0, 5.0), (2, "Q", 70 * day, 20.0), (1, "P", -20_000 * day, None), (1, "P", hour, None)])
    members = spark.createDataFrame([("both", "P"), ("both", "P"), ("both", "Q"), ("one", "Q")], "area string, address string")
    profile = network.member_hour_profile(rows, members, "area")
    # Three dates have rows at 23:00 in both; one row without a volume is all there is at 00:00.
    assert sorted(map(tuple, profile.collect())) == [("both", 0, 0.0), ("both", 23, 10.0), ("one", 23, 12.0)]
    assert not any("day" in keys for keys in groupings(profile))

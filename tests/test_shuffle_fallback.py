"""With every broadcast ruled out, joins shuffle (skewed keys split) and give the same results."""

import pytest

from footfall.plans import catalog, dashboard, network

JOBS = [
    dashboard.hour_of_day_profile, dashboard.time_series, dashboard.box_plot_stats, dashboard.sites_in_polygon,
    network.county_hour_profile, network.hourly_outliers, catalog.request_site_totals,
    catalog.request_time_series, catalog.request_headlines, catalog.resolve_report_selection,
    catalog.map_default_picks, catalog.study_area_totals,
]


def collected(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@pytest.fixture()
def no_broadcasts(spark):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor", "spark.sql.adaptive.skewJoin.enabled"]
    saved = {k: spark.conf.get(k, None) for k in keys}

    def apply():
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
        # Treat any partition over 1 KB and twice the median as skewed, so splitting is exercised.
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
        spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
        spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")

    yield apply
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_shuffle_joins_match_broadcast_joins(spark, folder_mid, job, no_broadcasts):
    want = collected(job(spark, folder_mid))
    no_broadcasts()
    df = job(spark, folder_mid)
    assert collected(df) == want
    if job in (catalog.request_site_totals, dashboard.hour_of_day_profile, network.county_hour_profile):
        from tests.test_plans import plan_text

        text = plan_text(df)
        assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text

"""Stream jobs end equal to the batch queries over the same archive."""

import pytest
from pyspark.sql import functions as F

from txwatch.operators import ingest, views
from txwatch.plans import common, streams


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.001"


def _same_bag(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_validated_stream_equals_batch_split(spark, sf):
    clean = streams.stream_validated_transfers(spark, sf)
    assert _same_bag(clean, common.transfers(spark, sf))


def test_trailing_kpis_equal_batch_kpis_per_bucket(spark, sf):
    got = streams.stream_trailing_kpis(spark, sf).orderBy("bucket_start").collect()
    legs = common.legs(spark, sf)
    bucket = (F.floor(F.unix_seconds("kafka_ts") / 10) * 10).alias("b")
    expected = legs.groupBy(bucket).agg(F.count(F.lit(1)).alias("legs"),
                                        F.count_distinct("user_id").alias("users"),
                                        F.sum("amount").alias("total")).orderBy("b").collect()
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert (g["legs"], g["active_users"]) == (e["legs"], e["users"])
        assert abs(g["total_amount"] - e["total"]) < 1e-6 * max(1.0, e["total"])


def test_kpis_from_stored_recent_legs(spark, sf):
    recent = common.stored_recent(spark, sf)
    as_of = common.latest_record_time(spark, sf)
    k = views.activity_kpis(views.activity_fallback(recent, as_of)).first()
    assert k["legs"] >= 1 and k["transfer_count"] <= k["legs"]
    assert ingest.recent_legs(common.legs(spark, sf)).count() == recent.count()

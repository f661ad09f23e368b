"""Queries without a fixed output, checked against what they are for."""

from pyspark.sql import functions as F

from tests.conftest import message, records, utc
from txwatch import config
from txwatch.operators import history, ingest, metrics


def test_late_event_report_lists_legs_behind_the_watermark(spark):
    # Made-up arrivals: the third record arrives after later traffic moved the watermark past it.
    values = [
        message("acc_1", "acc_2", 1.0, "2026-05-21T10:00:00Z", "a"),
        message("acc_1", "acc_2", 2.0, "2026-05-21T12:00:00Z", "b"),
        message("acc_1", "acc_2", 4.0, "2026-05-21T10:30:00Z", "c"),
    ]
    times = [utc("2026-05-21T10:00:01"), utc("2026-05-21T12:00:01"), utc("2026-05-21T12:00:05")]
    legs = ingest.transfer_legs(ingest.valid_transfers(records(spark, values, times)))
    spec = config.WindowSpec("30_minutes", 1800, 600)
    late = history.late_event_report(legs, spec).collect()
    assert {(r["tx_id"], r["direction"]) for r in late} == {("c", "sent"), ("c", "received")}
    assert all(r["watermark"] == utc("2026-05-21T11:50:00") and r["closed_windows"] == 3 for r in late)


def test_incremental_merges_equal_recomputation(spark, data_root):
    from txwatch.plans import common

    legs = common.legs(spark, f"{data_root}/sf0.001").cache()
    cuts = [F.lit(c) for c in legs.agg(F.percentile_approx("kafka_ts", [0.3, 0.6])).first()[0]]
    parts = [legs.filter(F.col("kafka_ts") <= cuts[0]), legs.filter(F.col("kafka_ts").between(cuts[0], cuts[1]) & (F.col("kafka_ts") > cuts[0])),
             legs.filter(F.col("kafka_ts") > cuts[1])]
    as_of = utc("2026-05-03T00:00:00")
    merged = metrics.with_counterparties(metrics.lifetime_metrics(parts[0], as_of), parts[0])
    for new in parts[1:]:
        merged = metrics.merge_lifetime(merged, new, as_of)
    full = metrics.lifetime_metrics(legs, as_of).select([F.col(c).alias(f"f_{c}") for c in metrics.LIFETIME_COLUMNS])
    keys = [merged["user_id"].eqNullSafe(full["f_user_id"]), merged["direction"] == full["f_direction"]]
    joined = merged.join(full, keys).cache()
    assert joined.count() == full.count() == merged.count()
    exact = F.col("f_lifetime_distinct_counterparties")
    off = joined.filter((F.col("lifetime_tx_count") != F.col("f_lifetime_tx_count"))
                        | (F.abs(F.col("lifetime_total_amount") - F.col("f_lifetime_total_amount")) > 1e-6)
                        | (F.abs(F.col("lifetime_distinct_counterparties") - exact) > F.greatest(F.lit(1.0), 0.15 * exact)))
    assert off.count() == 0


def test_jobs_on_new_records_skip_old_ones_in_the_scan(spark, data_root):
    from txwatch.plans import batch, dashboard

    for job in (dashboard.trailing_activity, batch.incremental_lifetime_merge):
        plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().toString()
        assert "GreaterThan" in plan.split("PushedFilters", 1)[1] and "(timestamp," in plan

"""Work is spread over tasks by its size, and rows are moved before they are multiplied, not after."""

import pytest
from pyspark.sql import functions as F

from txwatch import config
from txwatch.operators import bursts, senders, sliding


@pytest.fixture
def no_help(spark):
    """Joins and partitions as written: Spark neither broadcasts small tables nor deals out rows anew."""
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="module")
def legs(spark):
    """Made-up legs of 9 users over 40 days, one in 9 without a user."""
    return spark.range(900).select(
        F.when(F.col("id") % 9 > 0, F.concat(F.lit("user_"), F.col("id") % 9)).alias("user_id"),
        F.when(F.col("id") % 2 == 0, "sent").otherwise("received").alias("direction"),
        F.concat(F.lit("user_"), F.col("id") % 5).alias("counterparty"), (F.col("id") % 50 + 0.25).alias("amount"),
        F.timestamp_seconds(1_770_000_000 + F.pmod(F.xxhash64("id"), F.lit(40 * config.DAY))).alias("event_time"),
    ).localCheckpoint()


def test_windows_are_listed_by_tasks_for_their_number(spark, legs):
    spec = config.window_spec("3_hours")
    assert sliding.tasks_for(10, spec.panes) == 1 and sliding.tasks_for(1_000_000, spec.panes) > 40
    assert sliding.tasks_for(10**12, spec.panes) == sliding.MOST_TASKS
    assert sliding.sliding_metrics(legs, spec, tasks=13).rdd.getNumPartitions() == 13


def test_panes_are_moved_before_they_change_windows(no_help, legs, capsys):
    sliding.sliding_metrics(legs, config.window_spec("7_days")).explain()
    plan = capsys.readouterr().out  # the last step comes first
    assert plan.rindex("Generate inline") < plan.index("Exchange")


def test_rows_of_windows_are_moved_twice_by_the_tasks_asked_for(no_help, legs, capsys):
    sliding.sliding_metrics(legs, config.window_spec("3_months"), tasks=13).explain()
    moves = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line]
    assert len(moves) == 1 and all(", 13)" in move for move in moves)


def test_slides_are_moved_before_they_change_bursts(no_help, legs, capsys):
    bursts.activity_bursts(legs, tasks=13).explain()
    plan = capsys.readouterr().out
    assert plan.rindex("Generate inline") < plan.index("Exchange")
    assert ", 13)" in plan[plan.index("Exchange"):].splitlines()[0]


def test_a_busy_sender_is_spread_over_tasks(spark, no_help):
    """Made-up transfers, nearly all by one sender whose records have a key."""
    transfers = spark.range(2_000).select(
        F.when(F.col("id") % 100 > 0, F.lit(b"busy")).alias("key"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.when(F.col("id") % 100 > 0, "busy").otherwise(" Busy ").alias("send_id"), F.lit(1.0).alias("amount"))
    found = senders.with_true_sender(transfers, spark.createDataFrame([("busy",)], "user_id string"))
    tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert found.filter("send_id = 'busy'").count() == sum(tasks) == 2_000 and max(tasks) < 1_000

import math
import random

from pyspark.sql import functions as F

from txwatch.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"  # `rank` is an extra column whose name the operator uses too


def made_up_vectors():
    pick = random.Random(4)
    rows = [(i, [pick.gauss(0, 0.2) for _ in range(20)], pick.randrange(3), "x") for i in range(900)]
    centre = [pick.gauss(0, 0.4) for _ in range(20)]
    rows += [(2000 + i, [c + pick.gauss(0, 0.05) for c in centre], i % 3, "x") for i in range(200)]
    rows += [(3000 + i, rows[i][1], rows[i + 1][2], "x") for i in range(60)]  # equal vectors, so scores tie
    rows += [(3100, None, 1, "x"), (3110, [0.5] * 20, None, "x"), (None, [0.5] * 20, 1, "x"), (3120, [], 1, "x")]
    rows += [(3130, [None] + [0.5] * 19, 1, "x"), (3140, [math.nan] * 20, 1, "x"), (3150, [math.inf] * 20, 1, "x")]
    return rows + [(3160, [0.5] * 4, 1, "x"), (3170, [0.0] * 20, 2, "x"), rows[10], rows[11]]


def brute_force(rows):
    taken = {}
    for i, x, label, _ in rows:
        if i is not None and label is not None and x and all(c is not None and math.isfinite(c) for c in x):
            taken[i] = ([math.floor(256 * c) for c in x], label)
    for i, (anchor, label) in taken.items():
        if i % 10 == 0:
            scores = sorted((-sum(map(int.__mul__, anchor, x)), j, other) for j, (x, other) in taken.items())
            for p, j, _ in [s for s in scores if s[2] == label and s[1] != i][:5]:
                near = [s for s in scores if s[2] != label and -80 * p <= -100 * s[0] <= -100 * p][:5]
                yield from ((i, j, rank, k, -p, -n) for rank, (n, k, _) in enumerate(near, 1))


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAST_ROWS", 300)
    table = spark.createDataFrame(made_up_vectors(), SCHEMA)
    rows = [tuple(r) for r in table.collect()]  # with components as the table holds them
    out = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    wanted = set(brute_force(rows))
    assert len(wanted) > 500 and len(out) == len(wanted) and {tuple(r) for r in out} == wanted


def test_empty_table(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0

"""The quality model learns from every label."""

import numpy as np

from txwatch.llm import quality


def test_threshold_comes_from_all_labels(spark):
    """Made-up texts with 90 good and 210 bad ones, learned in blocks of about 60: 90 rank above the threshold."""
    rows = [(i, "word " * (1 + i) + "!" * (i * 7 % 50), int(i % 10 < 3)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.learn(docs.drop("quality"), docs.drop("text"), 60)
    ranks = np.array([quality.features(text) for _, text, _ in rows]) @ model.weights
    assert abs((ranks > model.threshold + 1e-9).sum() - 90) <= 1


def test_labels_of_one_kind(spark):
    docs = spark.createDataFrame([(1, "made-up text"), (2, "another one")], "doc_id long, text string")
    for label, threshold in ((1, 0.0), (0, np.inf)):
        labels = spark.createDataFrame([(1, label), (2, label), (3, 1 - label)], "doc_id long, quality int")
        assert quality.learn(docs, labels).threshold == threshold
    assert quality.learn(docs, labels.filter("false")).threshold == 0

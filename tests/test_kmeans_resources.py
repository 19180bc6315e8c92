"""Tests for the number of Python workers used by k-means."""

from shelfpick.operators import kmeans


def test_seeding_uses_one_python_worker_per_task(spark, monkeypatch, capsys):
    points = spark.range(60).selectExpr(
        "string(id) AS cust_id", "array(id % 4 / 4) AS feature"
    )
    original_collect = type(points).collect
    worker_counts = []

    def collect_spy(df):
        df.explain()
        worker_counts.append(capsys.readouterr().out.count("ArrowEvalPython"))
        return original_collect(df)

    monkeypatch.setattr(type(points), "collect", collect_spy)
    centroids = kmeans.fit_centres(points, k=6, iterations=2, seed=1)
    assert sorted(centroids.ravel()) == [0, 0.25, 0.5, 0.75]
    assert max(worker_counts) == 1

"""Test that per-customer, per-good counts are sorted within files for downstream shuffles."""

import pyarrow.parquet as pq

from shelfpick.defaults import AS_OF, CUTOFF
from shelfpick.operators.actions import compute_scores_and_malformed_lines
from shelfpick.operators.purchase_model import History
from shelfpick.sources.shop import Shop


def test_score_files_are_sorted_by_good_id(spark):
    # These log lines are synthetic.
    line = "concat('BROWSE 2024-05-01T10:00:00 U', id, ' G', pmod(hash(id), 50), ' web') AS line"
    scores, _ = compute_scores_and_malformed_lines(spark.range(2000).selectExpr(line))
    assert scores.count() == 2000
    for path in scores.inputFiles():
        good_ids = pq.read_table(path)["good_id"].to_pylist()
        assert good_ids == sorted(good_ids)


def test_history_files_are_sorted_by_good_id(spark, empty):
    # These log lines are synthetic.
    line = "concat('BROWSE 2024-05-01T10:00:00 U', id, ' G', pmod(hash(id), 50), ' web') AS line"
    shop = Shop(spark, empty.path).replace(log=spark.range(2000).selectExpr(line))
    history, _ = History.before_each(shop, CUTOFF, AS_OF)
    assert history.pairs.count() == 2000
    for path in history.pairs.inputFiles():
        good_ids = pq.read_table(path)["good_id"].to_pylist()
        assert good_ids == sorted(good_ids)

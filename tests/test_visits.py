"""Test the input passed to each block's task."""

import pyarrow as pa
from pyspark.sql.types import StructType

from shelfpick.operators.visits import visit_blocks


def test_block_handler_receives_all_members_and_probes_without_null_arrays(
    spark, monkeypatch
):
    probes, members = (
        spark.range(count).selectExpr(
            "id", "int(id % 2) AS block", "array(double(id)) AS vector"
        )
        for count in (6, 40)
    )
    map_in_arrow = type(probes).mapInArrow
    captured_dfs = []

    def spy_map_in_arrow(df, *args):
        captured_dfs.append(df)
        return map_in_arrow(df, *args)

    def build_handler(block_members):
        return lambda batch: [
            pa.record_batch({"id": batch["id"].to_numpy() + len(block_members)})
        ]

    monkeypatch.setattr(type(probes), "mapInArrow", spy_map_in_arrow)
    result = visit_blocks(
        probes, members, ["block"], build_handler, StructType.fromDDL("id bigint")
    )
    assert sorted(row.id for row in result.collect()) == list(range(20, 26))
    assert (
        captured_dfs[0]
        .filter("member.vector IS NULL OR visit.vector IS NULL")
        .isEmpty()
    )

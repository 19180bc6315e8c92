"""Test the pipeline end to end on sample data with injected synthetic rows."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from shelfpick.sources.scratch import materialize
from tests.llm.corpora import sample_dir, read_sample_rows

SCALE = "sf0.001"


def write_corpus(output_dir, rows: list[dict]) -> str:
    schema = pq.read_schema(f"{sample_dir(SCALE)}/documents.parquet")
    schema = schema.append(pa.field("copy", "string"))
    pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / "documents.parquet")
    shutil.copy(f"{sample_dir(SCALE)}/benchmark.parquet", output_dir)
    return str(output_dir)


def test_each_stage_removes_the_expected_injected_rows(
    spark, settings, monkeypatch, tmp_path
):
    rows = read_sample_rows("documents", SCALE)
    longest_doc = max(rows, key=lambda row: len(row["text"]))
    injected = {
        1001: None,
        1002: "1234 5678 !!!",
        1003: "漢字と仮名だけで 書かれた 文章",
        2001: longest_doc["text"],
        2002: longest_doc["text"].replace(" ", "  ") + " postscript",
        3001: f"{rows[0]['text'][:300]} {read_sample_rows('benchmark', SCALE)[0]['text']}",
    }
    rows += [{"doc_id": doc_id, "text": text} for doc_id, text in injected.items()] + [
        rows[5]
    ]
    outputs = []

    def materialize_and_capture(docs):
        df = materialize(docs)
        outputs.append(
            pa.concat_tables(pq.read_table(f) for f in sorted(df.inputFiles()))
        )
        return df

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_capture)
    settings("spark.shelfpick.tokens.dir", tmp_path / "tokens")
    exported = (
        corpus_pipeline.run(spark, write_corpus(tmp_path, rows))
        .orderBy("start")
        .collect()
    )

    assert all(table.column_names == [*rows[0], "copy"] for table in outputs[:4])
    filtered, deduped, decontaminated, mixed = (
        table["doc_id"].to_pylist() for table in outputs[:4]
    )
    assert {row["doc_id"] for row in rows} - set(filtered) == {1001, 1002, 1003}
    assert len(set(deduped)) == len(deduped) > 0.85 * len(filtered)
    assert set(injected) & set(deduped) == {3001}
    assert 3001 not in decontaminated and len(decontaminated) > 0.9 * len(deduped)
    assert (
        set(mixed) < set(decontaminated)
        and len(set(mixed)) < len(mixed)
        and mixed != sorted(mixed)
    )
    assert [row.doc_id for row in exported] == mixed
    assert list((tmp_path / "tokens").glob("*.arrows"))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()

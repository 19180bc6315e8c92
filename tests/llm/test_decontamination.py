"""Test winnowing against brute-force window matching. The benchmark items here are synthetic."""

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from shelfpick.llm import jobs
from shelfpick.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    assert_columns_untouched,
    documents,
    make_edge_case_rows,
    generate_text,
    sample_dir,
    tally,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

QUESTION = "Which of these Eleven rivers flows north through the old Ö valley?"


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def compute_expected_overlap(
    text: str | None, items: list[tuple], window: int
) -> tuple:
    """Return the word count, matched word count, matched positions and matching item IDs."""
    words = split_words(text)
    ngram_index = {}
    matched_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, split_words(item)) for item_id, item in items):
        for start in range(max(len(item) - window + 1, bool(item))):
            ngram_index.setdefault(tuple(item[start : start + window]), set()).add(
                item_id
            )
    for size in set(map(len, ngram_index)):
        for start in range(len(words) - size + 1):
            if ids := ngram_index.get(tuple(words[start : start + size])):
                matched_positions.update(range(start, start + size))
                matched_ids |= ids
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(matched_positions)),
        tuple(sorted(matched_ids - {None})),
    )


@pytest.mark.parametrize(("window", "gram"), [(10, 5), (6, 1), (4, 9)])
def test_find_contamination_matches_brute_force(spark, no_broadcast, window, gram):
    rng = random.Random(window)

    def generate_repetitive_text(num_words: int) -> str:
        """Sample three words, two differing only mid-word, to force hash ties and collisions."""
        return " ".join(
            rng.choices(["la", "x" * 9 + "a" + "x" * 9, "x" * 19], k=num_words)
        )

    items = list(
        enumerate(generate_repetitive_text(rng.randrange(5, 30)) for _ in range(40))
    )
    items += [
        (50, QUESTION),
        (50, QUESTION),
        (7, "far"),
        (51, "two, WORDS!"),
        (52, "same " * 11),
    ]
    items += [(53, None), (54, ""), (55, "?!"), (None, generate_text(-1, 25))]
    texts = [
        f"See: {QUESTION.upper()}",
        QUESTION.replace("north", "south"),
        QUESTION.lower(),
    ]
    rows = make_edge_case_rows(
        *texts, *(generate_repetitive_text(rng.randrange(80)) for _ in range(60))
    )

    report = find_contamination(
        documents(spark, rows), benchmark(spark, items), window, gram
    )
    actual = Counter()
    for row in report.collect():
        matched_positions = tuple(
            position for span in row.spans for position in range(*span)
        )
        assert all(
            left.end < right.start for left, right in zip(row.spans, row.spans[1:])
        )
        actual[
            row.doc_id, row.n_words, row.n_hit, matched_positions, tuple(row.item_ids)
        ] += 1
    assert actual == Counter(
        (doc_id, *compute_expected_overlap(text, items, window))
        for doc_id, text in rows
    )


def test_only_contaminated_rows_are_dropped(spark):
    rows = make_edge_case_rows("clean", f"A long way in. {QUESTION}") + [
        (None, QUESTION)
    ]
    docs = documents(spark, rows)
    result = drop_contaminated(docs, benchmark(spark, [(1, QUESTION)]))
    expected = [row for row in rows if QUESTION not in (row[1] or "")]
    assert tally(result, "doc_id", "text") == Counter(expected)
    assert_columns_untouched(result, docs)


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
    report = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert report.drop("text_hash").collect() == [(1, 2, 0, [], [])]


def test_benchmark_overlap_matches_reference_sql_on_sample(spark):
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.execute(f"CREATE VIEW {name} AS FROM '{sample_dir()}/{name}.parquet'")
    actual = jobs.benchmark_overlap(spark, sample_dir()).toArrow()
    assert_same_rows(actual, pa.table(conn.sql(jobs.BENCHMARK_OVERLAP_SQL)))
    assert any(actual["contaminated"].to_pylist())

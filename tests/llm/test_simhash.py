"""Test SimHash near-duplicate grouping against brute-force pairwise fingerprint comparison."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfpick.llm import jobs
from shelfpick.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicates,
)
from tests.llm.corpora import (
    assert_columns_untouched,
    documents,
    make_edge_case_rows,
    generate_text,
    sample_dir,
    read_sample_rows,
    tally,
)

MASK = (1 << 64) - 1


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_components(
    fingerprints: Iterable[int], max_distance: int
) -> dict[int, frozenset]:
    components = {value: frozenset([value]) for value in fingerprints}
    for a, b in combinations(components, 2):
        if ((a ^ b) & MASK).bit_count() <= max_distance and b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def expected_components(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = reference_components(fingerprints, 2)
    member_ids = {}
    for (doc_id, _), value in zip(rows, fingerprints):
        member_ids.setdefault(components[value], set()).add(doc_id)
    return [
        (doc_id, value, min(member_ids[components[value]] - {None}, default=None))
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    base_text = generate_text(1, 1500)
    variants = [f"{base_text} {generate_text(seed, seed)}" for seed in range(30)]
    return make_edge_case_rows(
        base_text, base_text.upper(), *variants, *[generate_text(2, 50)] * 25
    ) + [(None, base_text)]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_edges_form_same_connected_components_as_brute_force(spark, distance):
    rng = random.Random(distance)
    fingerprints = {0, -1, 1 << 62, -(1 << 63)}
    for _ in range(6):
        value = rng.getrandbits(64)
        for _ in range(25):
            value ^= sum(
                1 << bit for bit in rng.sample([*range(10), 63], rng.randint(1, 4))
            )
            fingerprints.add(value - (value >> 63 << 64))
    edges = find_near_duplicate_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"), distance
    ).collect()
    assert all(0 < ((a ^ b) & MASK).bit_count() <= distance for a, b in edges)
    components = {value: frozenset([value]) for value in fingerprints}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    assert components == reference_components(fingerprints, distance)


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    df = spark.range(1).select(
        fingerprint(F.lit("One\ttwo É")), F.xxhash64(F.lit("one two É"))
    )
    assert len(set(df.first())) == 1


def test_components_match_reference_on_edge_case_rows(spark, no_broadcast, rows):
    actual = find_near_duplicates(documents(spark, rows)).collect()
    expected = expected_components(rows)
    actual_unsigned = (
        (row.doc_id, row.fingerprint & MASK, row.component_id) for row in actual
    )
    assert Counter(actual_unsigned) == Counter(expected)
    assert len({value for _, value, component_id in expected if component_id == 0}) > 3


def test_dedup_keeps_one_row_per_component_and_shuffles_text_once(
    spark, no_broadcast, rows, capsys
):
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    components = reference_components((reference_simhash(text) for _, text in rows), 2)
    expected = {
        (min_id, components[value]) for _, value, min_id in expected_components(rows)
    }
    actual = tally(deduped_df, "doc_id", "text").elements()
    assert Counter(
        (i, components[reference_simhash(text)]) for i, text in actual
    ) == Counter(expected)
    assert_columns_untouched(deduped_df, docs)
    deduped_df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert (
        sum("row#" in columns or "text#" in columns for columns in exchange_inputs) == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_components_match_reference_on_sample_data(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    expected = [
        (i, f"{value:016x}", min_id) for i, value, min_id in expected_components(rows)
    ]
    assert sorted(jobs.near_duplicate_groups(spark, sample_dir()).collect()) == sorted(
        expected
    )

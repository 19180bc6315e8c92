"""Unit tests for the ALS block solver that run without Spark."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest

from shelfpick.functions.als_blocks import BlockSolver, NormalEquations
from shelfpick.functions.vectors import to_matrix


def ratings(
    own: np.ndarray, partner: np.ndarray, scores: np.ndarray
) -> list[pa.RecordBatch]:
    zeros = np.zeros(len(own), np.int32)
    block_columns = {"block": zeros, "partner_block": zeros, "is_split": zeros > 0}
    rating_columns = {
        "own": own,
        "partner": partner,
        "draw": own.astype(np.int64),
        "score": scores,
    }
    return pa.table(block_columns | rating_columns).to_batches(10_000)


def test_single_item_block_is_solved_with_bounded_memory():
    count = 400_000
    solver = BlockSolver(NormalEquations(10, 0.01, False), 1)
    customer_ids = np.arange(count, dtype=np.int32)
    item_ids = np.ones(count, np.int32)
    scores = 1.0 + customer_ids % 8
    messages = solver.start(solver.pack(ratings(customer_ids, item_ids, scores)))
    block = solver.pack(ratings(item_ids, customer_ids, scores))

    tracemalloc.start()
    try:
        solved = solver.step(block, messages)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()

    assert peak_bytes < 80 * count
    fixed = to_matrix(solver.unpack(messages)["factors"])
    expected = np.linalg.solve(
        fixed.T @ fixed + 0.01 * count * np.eye(10), fixed.T @ scores
    )
    np.testing.assert_allclose(
        to_matrix(solver.unpack(solved)["factors"])[0], expected, rtol=1e-5
    )


def make_sparse_good_block(
    solver: BlockSolver, count: int
) -> tuple[pa.Table, pa.Table]:
    """Return a block for one item rated by 1% of ``count`` customers, and all customer vectors."""
    customer_ids = np.arange(count, dtype=np.int32)
    item_ids = np.ones(count, np.int32)
    scores = 1.0 + customer_ids % 7
    block = solver.pack(ratings(item_ids[::100], customer_ids[::100], scores[::100]))
    return block, solver.start(solver.pack(ratings(customer_ids, item_ids, scores)))


def test_reader_retains_only_vectors_needed_by_its_blocks():
    solver = BlockSolver(NormalEquations(10, 0.01, False), 1)
    allocated = []
    block, messages = make_sparse_good_block(solver, 800_000)
    rows = pa.concat_tables(
        [block, messages], promote_options="default"
    ).combine_chunks()

    def iter_batches():
        for index in range(len(rows)):
            allocated.append(pa.total_allocated_bytes())
            yield from rows.take([index]).to_batches()

    assert solver.read(iter_batches()) == solver.step(block, messages)
    assert (
        len(allocated) == len(rows)
        and max(allocated) - allocated[0] < messages.nbytes / 4
    )


@pytest.mark.parametrize("implicit", [False, True])
@pytest.mark.parametrize("place", [0, 1, 2, 99])
def test_reader_handles_blocks_at_any_position_in_the_input(place, implicit):
    solver = BlockSolver(NormalEquations(10, 0.01, implicit), 1)
    block, messages = make_sparse_good_block(solver, 100_000)
    blocks = pa.concat_tables([block, block])
    rows = pa.concat_tables(
        [messages[:place], blocks, messages[place:]], promote_options="default"
    )
    assert solver.read(iter(rows.combine_chunks().to_batches(2))) == solver.step(
        blocks, messages
    )


def measure_peak_memory(func: Callable[[], pa.Table]) -> tuple[pa.Table, int]:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_solving_full_block_does_not_unpack_all_ratings_at_once():
    n_items = 1999
    n_customers = 1001
    solver = BlockSolver(NormalEquations(10, 0.01, False), 1)
    item_ids, cust_ids = np.divmod(
        np.arange(n_items * n_customers, dtype=np.int32), n_customers
    )
    scores = np.random.default_rng(3).integers(1, 9, len(item_ids)).astype(float)
    block = solver.pack(ratings(item_ids, cust_ids, scores))
    first_item_columns = (
        column[:n_customers] for column in (cust_ids, item_ids, scores)
    )
    messages = solver.start(solver.pack(ratings(*first_item_columns)))

    solved, peak_bytes = measure_peak_memory(lambda: solver.step(block, messages))

    assert peak_bytes < 4 * len(scores)
    fixed = to_matrix(solver.unpack(messages)["factors"])
    normal_matrix = fixed.T @ fixed + 0.01 * n_customers * np.eye(10)
    expected = np.linalg.solve(
        normal_matrix, fixed.T @ scores.reshape(n_items, n_customers).T
    ).T
    np.testing.assert_allclose(
        to_matrix(solver.unpack(solved)["factors"]), expected, rtol=1e-5
    )


def make_single_rating_block(
    solver: BlockSolver, count: int
) -> tuple[pa.Table, pa.Table]:
    """Return a block of ``count`` customers each rating one of 50 items, and the item vectors."""
    customer_ids = np.arange(count, dtype=np.int32)
    item_ids = customer_ids % 50
    scores = 1.0 + customer_ids % 7
    block = solver.pack(ratings(customer_ids, item_ids, scores))
    return block, solver.start(
        solver.pack(ratings(item_ids[:50], customer_ids[:50], scores[:50]))
    )


def test_implicit_feedback_avoids_float64_copy_of_block():
    count = 1_000_000
    solver = BlockSolver(NormalEquations(10, 0.01, True), 1)
    block, messages = make_single_rating_block(solver, count)

    solved, peak_bytes = measure_peak_memory(lambda: solver.step(block, messages))

    assert peak_bytes < 130 * count
    vectors = to_matrix(solver.unpack(solved)["factors"])
    gram = to_matrix(solved["grams"].drop_null()).reshape(2, 10, 10)[0]
    np.testing.assert_allclose(gram, vectors.T @ vectors, rtol=1e-9)


def test_initial_vectors_use_bounded_memory_and_depend_only_on_ids():
    count = 400_000
    solver = BlockSolver(NormalEquations(10, 0.01, False), 1)
    block, _ = make_single_rating_block(solver, count)

    messages, peak_bytes = measure_peak_memory(lambda: solver.start(block))

    assert peak_bytes < 130 * count
    subset = np.arange(0, count, 997, dtype=np.int32)
    subset_messages = solver.start(
        solver.pack(ratings(subset, subset, np.ones(len(subset))))
    )
    assert solver.unpack(messages).take(subset) == solver.unpack(subset_messages)


def test_messages_for_many_receivers_are_split_across_buffers():
    count, receivers = 20_000, 50
    solver = BlockSolver(NormalEquations(10, 0.01, False), receivers)
    customer_ids, item_ids = np.divmod(
        np.arange(count * receivers, dtype=np.int32), receivers
    )
    rows = pa.Table.from_batches(
        ratings(customer_ids, item_ids, np.ones(len(item_ids)))
    )
    rows = rows.drop_columns("partner_block").append_column(
        "partner_block", rows["partner"]
    )
    block = solver.pack(rows.to_batches())

    sent, peak_bytes = measure_peak_memory(lambda: solver.start(block))

    assert (
        max(peak_bytes, *(batch.nbytes for batch in sent.to_batches()))
        < sent.nbytes / 4
    )
    assert sent["receiver"].to_pylist() == list(range(receivers))
    assert len(solver.unpack(sent)) == count
    assert all(
        solver.unpack(sent.slice(row, 1)) == solver.unpack(sent) for row in (0, 17, 49)
    )

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import top_k
from panelcast.runtime.bounded import create_local_dataframe
from tests.llm.samples import with_conflicting_columns

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_ids, vectors, k):
    rows = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        rows += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return [(*row[:3], min(max(row[3], -(2**63)), 2**63 - 1)) for row in rows]


def generate_skewed_vectors(count):
    rng = np.random.default_rng(0)
    correlated = (
        rng.normal(size=(count, 12)) * 0.6 ** np.arange(12) @ rng.normal(size=(12, 12))
    )
    return (correlated * rng.lognormal(2, 1, (count, 1))).astype(int)


def test_multiple_blocks_with_duplicate_vectors_match_brute_force(spark):
    matrix = generate_skewed_vectors(600)
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = create_local_dataframe(spark, vectors.items(), SCHEMA)
    actual = top_k.top_inner_products(
        df.filter("vec_id % 5 = 0"), df, 5, numbers_per_block=600
    )
    assert sorted(actual.collect()) == brute_force_top_k(range(0, 600, 5), vectors, 5)


def test_handles_edge_case_vectors(spark):
    valid_vectors = {
        1: [3, 4],
        2: [3, 4],
        3: [-3],
        4: [],
        5: [0, 0, 0],
        6: [2**30, 1],
        7: [2**30, 2],
    }
    valid_vectors[10] = [2**40]
    ignored_rows = [(None, [9, 9]), (8, None), (9, [1, None]), (1, [3, 4]), (2, [5, 5])]
    df = with_conflicting_columns(
        create_local_dataframe(spark, [*valid_vectors.items(), *ignored_rows], SCHEMA)
    )
    actual = top_k.top_inner_products(df, df, 10)
    assert sorted(actual.collect()) == brute_force_top_k(
        valid_vectors, valid_vectors, 10
    )


def test_overflowing_products_rank_exactly_and_long_vectors_are_not_truncated(spark):
    vectors = {i: [2**62, i] for i in range(1, 6)}
    vectors |= {
        6: [-(2**62), 1],
        7: [2**40],
        8: [0] * 19_999 + [5],
        9: [0, 1] + [0] * 19_997 + [7],
    }
    df = create_local_dataframe(spark, vectors.items(), SCHEMA)
    actual = top_k.top_inner_products(df, df, 5)
    assert sorted(actual.collect()) == brute_force_top_k(vectors, vectors, 5)


@pytest.mark.parametrize("queries, vectors", [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_candidate_pairs(spark, queries, vectors):
    dfs = (
        create_local_dataframe(spark, [(1, [1])] * count, SCHEMA)
        for count in (queries, vectors)
    )
    assert top_k.top_inner_products(*dfs, 5).collect() == []


def test_quantise_floors_values_and_maps_non_finite_to_null(spark):
    values = [0.5, -0.001, float("nan"), float("inf"), None, 1e30]
    df = create_local_dataframe(spark, [(values,)], "embedding array<float>")
    assert df.select(top_k.quantise("embedding")).first()[0] == [
        128,
        -1,
        *[None] * 3,
        2**63 - 1,
    ]


def test_bounds_prune_most_exact_inner_products(monkeypatch):
    matrix = generate_skewed_vectors(20_000)
    matrix = matrix[np.argsort(-np.linalg.norm(matrix, axis=1))]
    norms = np.linalg.norm(matrix, axis=1)
    axes = np.linalg.svd(matrix.T @ matrix)[0]
    rows = pa.table(
        {"vec_id": range(len(matrix)), "vector": matrix.tolist(), "length": norms}
    )
    original_products = top_k._products
    product_counts = []
    monkeypatch.setattr(
        top_k,
        "_products",
        lambda *args: product_counts.append(len(args[1])) or original_products(*args),
    )
    queries = top_k.VectorBlock.of(rows[5_000:5_050], axes, 3)
    top_k.scan_top_k(
        queries,
        np.full(50, top_k.NO_THRESHOLD),
        top_k.VectorBlock.of(rows, axes, 3),
        5,
        True,
    )
    assert sum(product_counts) < 0.02 * 50 * len(matrix)

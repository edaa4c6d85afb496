import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulcast.llm import queries, queries_sql
from haulcast.llm.bit_slices import build_index, quantise_vectors, search_index
from haulcast.session import create_local_df
from tests.comparison import assert_matches_sql, rows_of


def brute_force_search(
    vectors: dict[int, list[float]], k: int, exclude_self: bool
) -> list[tuple]:
    quantised = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    hits = []
    for query_id in sorted(quantised):
        candidate_ids = [
            vec_id for vec_id in quantised if vec_id != query_id or not exclude_self
        ]
        ranked = sorted(
            (-sum(map(int.__mul__, quantised[query_id], quantised[vec_id])), vec_id)
            for vec_id in candidate_ids
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return hits


def search_all(
    spark, rows: list[tuple], k: int, exclude_self: bool = True
) -> list[tuple]:
    df = create_local_df(spark, rows, "vec_id long, embedding array<double>").coalesce(
        2
    )
    vectors_df = quantise_vectors(
        df.withColumns(
            dict.fromkeys(["values", "block", "score", "rank"], F.lit("in the way"))
        )
    )
    return rows_of(
        search_index(
            build_index(vectors_df, block_rows=100),
            vectors_df,
            k,
            exclude_self,
            tile_queries=150,
        )
    )


def test_nearest_vectors_matches_reference_sql(spark, small):
    assert_matches_sql(
        queries.nearest_vectors(spark, small), queries_sql.NEAREST_VECTORS, small
    )


@pytest.mark.parametrize("skip_own", [True, False])
def test_search_handles_ties_duplicates_and_edge_case_vectors(spark, skip_own):
    rng = np.random.default_rng(9)
    vectors = [
        *rng.normal(0, 0.2, (100, 7)).tolist(),
        *(rng.integers(-1, 2, (100, 7)) / 256).tolist(),
    ]
    vectors += [*[[0.3] * 7] * 90, [0.0] * 7, [], [-0.001], [0.1] * 12, [1e6, -1e6] * 3]
    valid = dict(zip(rng.permutation(len(vectors)).tolist(), vectors, strict=True)) | {
        -5: [0.5] * 7
    }
    invalid = [
        (900, None),
        (901, [1.0, None]),
        (902, [math.nan]),
        (903, [-math.inf]),
        (None, [1.0]),
        (-5, [0.4] * 7),
    ]
    assert search_all(
        spark, [*valid.items(), *invalid], 5, skip_own
    ) == brute_force_search(valid, 5, skip_own)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_search_with_fewer_than_k_candidates(spark, count):
    vectors = {vec_id: [vec_id - 1.0, 0.5] for vec_id in range(count)}
    assert search_all(spark, list(vectors.items()), 5) == brute_force_search(
        vectors, 5, True
    )

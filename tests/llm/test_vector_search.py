import math
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from findaid.llm import exact_search, graph_walk, jobs
from findaid.llm.batches import reduce_sorted_groups
from findaid.llm.neighbor_graph import NeighborGraph
from findaid.llm.nn_descent import (
    initial_join_groups,
    next_join_groups,
    sample_neighborhoods,
    with_members,
)
from findaid.llm.vectors import filter_finite_vectors
from tests.llm.corpus import (
    make_arrow_table,
    make_dataframe,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_matches_sql, rows

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"
INTEGER_VECTORS_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"
INVALID_EMBEDDINGS = [
    (100, None),
    (150, [1.0, None]),
    (200, [math.nan, 1.0]),
    (250, [-math.inf, 1.0]),
    (None, [9.0, 9.0]),
]


def brute_force_top_k(vectors, query_ids, k):
    for query_id in sorted(query_ids):
        candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
        scores = sorted(
            (
                -sum(
                    a * b for a, b in zip(vectors[query_id], vectors[n], strict=False)
                ),
                n,
            )
            for n in candidate_ids
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )


@pytest.mark.parametrize("tile_rows", [exact_search.TILE_ROWS, 16])
def test_top_inner_products_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(2)
    matrix = (
        rng.normal(size=(400, 12)) * rng.lognormal(size=(400, 1)) * np.arange(1, 13)
    ).astype(int)
    matrix[rng.choice(400, 130)] = matrix[7]
    vectors = dict(enumerate(matrix.tolist(), -70)) | {
        0: [0] * 12,
        7: [],
        14: [-3, 2],
        21: [2**30, 1],
        28: [2**30, 2],
    }
    vectors_df = make_dataframe(
        spark, [*vectors.items(), (14, [-3, 2]), (14, [-4])], INTEGER_VECTORS_SCHEMA
    )
    vectors_df = with_conflicting_columns(vectors_df, "norm shard rank score")
    result_df = exact_search.top_inner_products(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, 5, tile_rows
    )
    assert rows(result_df) == list(
        brute_force_top_k(vectors, [n for n in vectors if n % 7 == 0], 5)
    )


def test_bounds_prune_most_exact_inner_products(spark, monkeypatch):
    matrix = (
        (np.random.default_rng(3).normal(size=(8_000, 32)) * 500 / np.arange(1, 33))
        .astype(int)
        .tolist()
    )
    pair_counts = []
    exact_products = exact_search._exact_products
    monkeypatch.setattr(
        exact_search,
        "_exact_products",
        lambda *args: pair_counts.append(len(args[1])) or exact_products(*args),
    )
    query_block = make_arrow_table(
        list(enumerate(matrix[:20])),
        "query_id BIGINT, vector ARRAY<BIGINT>, floor BIGINT",
    )
    result = exact_search._Searcher(np.eye(32)[:, :4], 5).search(
        query_block, make_arrow_table(list(enumerate(matrix)), INTEGER_VECTORS_SCHEMA)
    )
    assert result["vec_id"].to_pylist() == [
        row[2] for row in brute_force_top_k(dict(enumerate(matrix)), range(20), 5)
    ]
    assert sum(pair_counts) < 0.1 * 20 * 8_000


def test_components_are_floored_and_invalid_vectors_are_excluded(spark, tmp_path):
    embeddings = [
        (0, [1.0, -0.001]),
        (1, [0.5, 1.0]),
        (2, [0.0, 0.0]),
        (3, [1e15, 0.0]),
        (4, [1e30, 0.0]),
        *INVALID_EMBEDDINGS,
    ]
    result_df = jobs.highest_inner_products(
        spark, write_corpus(tmp_path, embeddings=embeddings)
    )
    assert rows(result_df) == [
        (0, 1, 4, 2**63 - 1),
        (0, 2, 3, 2**63 - 1),
        (0, 3, 1, 256 * 128 - 256),
        (0, 4, 2, 0),
    ]


@pytest.mark.parametrize("shape", ["huge", "wide"])
def test_ranking_matches_brute_force_for_large_magnitudes_and_dimensions(spark, shape):
    rng = np.random.default_rng(11)
    if shape == "huge":
        matrix = rng.normal(size=(60, 2)) * 10.0 ** rng.choice(
            [0, 0, 9, 20, 38, 200], (60, 2)
        )
        matrix[:6] = [[1, 0], [9, 1e20], [0, 0], [1e30, 1], [1e30, 2], [-1e300, -1e300]]
    else:
        matrix = rng.normal(size=(60, 5_120))
    input_df = filter_finite_vectors(
        make_dataframe(
            spark,
            list(enumerate(matrix.tolist())),
            "vec_id BIGINT, embedding ARRAY<DOUBLE>",
        )
    )
    vectors_df = exact_search.quantize(input_df, 256)
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in enumerate(matrix.tolist())
    }
    expected = [
        (*row[:3], max(-(2**63), min(row[3], 2**63 - 1)))
        for row in brute_force_top_k(quantized, range(12), 40)
    ]
    assert (
        rows(
            exact_search.top_inner_products(
                vectors_df.filter("vec_id < 12"), vectors_df, 40, tile_rows=45
            )
        )
        == expected
    )


def test_highest_inner_products_matches_reference_sql(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    assert_matches_sql(
        jobs.highest_inner_products(spark, data_dir), "highest_inner_products", data_dir
    )


def collect_initial_candidate_groups(spark, matrix, degree):
    codes = [
        (node, code.tobytes())
        for node, code in enumerate(matrix.clip(-127, 127).astype(np.int8))
    ]
    groups_df = initial_join_groups(
        make_dataframe(spark, codes, "node BIGINT, code BINARY"), len(codes), degree
    )
    return [
        members
        for _, members in rows(groups_df.groupBy("hub").agg({"node": "collect_list"}))
    ]


def test_initial_join_groups_pair_nearby_nodes_far_more_often_than_chance(spark):
    rng, num_clusters = np.random.default_rng(7), 200
    matrix = 30 * np.tile(
        rng.normal(size=(num_clusters, 32)), (15, 1)
    ) + 15 * rng.normal(size=(15 * num_clusters, 32))
    groups = collect_initial_candidate_groups(spark, matrix, degree=8)
    same_cluster = [
        a % num_clusters == b % num_clusters
        for members in groups
        for a, b in combinations(members, 2)
    ]
    assert np.mean(same_cluster) > 10 / num_clusters


def test_initial_join_groups_stay_small_in_dense_cluster_and_include_outliers(spark):
    matrix = 100 + np.random.default_rng(8).normal(size=(3_000, 16))
    matrix[0] *= -1
    groups = collect_initial_candidate_groups(spark, matrix, degree=8)
    assert max(map(len, groups)) <= 3 * 16
    assert {node for members in groups if len(members) > 1 for node in members} == set(
        range(3_000)
    )


def test_only_nodes_with_new_edges_form_join_groups(spark):
    adjacency = [
        (1, [2, 3], [False, True]),
        (2, [1], [True]),
        (3, [4], [False]),
        (4, [3], [False]),
    ]
    groups_df = next_join_groups(
        make_dataframe(
            spark,
            adjacency,
            "node BIGINT, neighbors ARRAY<BIGINT>, fresh ARRAY<BOOLEAN>",
        ),
        2,
        1,
    )
    assert rows(groups_df) == [
        (1, 1, False),
        (1, 2, False),
        (1, 3, True),
        (3, 1, True),
        (3, 3, False),
        (3, 4, False),
    ]


def test_join_groups_use_all_partitions_and_broadcast_vectors_are_not_shuffled(spark):
    adjacency_df = spark.range(300).selectExpr(
        "id AS node", "array((id + 1) % 300) AS neighbors", "array(true) AS fresh"
    )
    members_df = (
        spark.range(300)
        .selectExpr("id AS node", "binary(string(id)) AS unit")
        .hint("broadcast")
    )
    joined_df = with_members(
        next_join_groups(adjacency_df, 2, 1, tasks=5), members_df, tasks=5
    )
    sizes_df = joined_df.mapInArrow(
        lambda batches: iter([pa.record_batch({"n": [sum(map(len, batches))]})]),
        "n BIGINT",
    )
    partition_sizes = [row.n for row in sizes_df.collect()]
    assert (
        len(partition_sizes) == 5
        and min(partition_sizes) > 0
        and sum(partition_sizes) == 3 * 300
    )
    final_plan = (
        sizes_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("Exchange hashpartitioning(hub") == 1
    assert final_plan.index("BroadcastHashJoin") < final_plan.index(
        "Exchange hashpartitioning(hub"
    )


def test_reverse_edge_sampling_is_capped_and_independent_of_partitioning(spark):
    adjacency = [
        (node, [0, node % 600 + 1], [node % 2 == 0, False]) for node in range(1, 601)
    ] + [(601, [], [])]
    adjacency_df = make_dataframe(
        spark, adjacency, "node BIGINT, neighbors ARRAY<BIGINT>, fresh ARRAY<BOOLEAN>"
    )
    (_, neighbors, is_new), *other_rows = result = rows(
        sample_neighborhoods(adjacency_df.repartition(7), 4)
    )
    assert len(set(neighbors)) == 4 and list(is_new) == [
        neighbor % 2 == 0 for neighbor in neighbors
    ]
    assert [set(row[1]) for row in other_rows] == [
        {0, node % 600 + 1, (node - 2) % 600 + 1} for node in range(1, 601)
    ]
    assert rows(sample_neighborhoods(adjacency_df.coalesce(1), 4)) == result
    assert rows(sample_neighborhoods(adjacency_df, 4, seed=1))[0] != result[0]


def test_reduce_sorted_groups_buffers_one_batch_at_a_time():
    keys, batch_sizes = [1, *[2] * 100, 3, 3, 4], []

    def sum_by_key(batch):
        batch_sizes.append(len(batch))
        group_keys, offsets = np.unique(batch["key"].to_numpy(), return_index=True)
        return pa.record_batch(
            {
                "key": group_keys,
                "total": np.add.reduceat(batch["total"].to_numpy(), offsets),
            }
        )

    batches = pa.table({"key": keys, "total": [1] * len(keys)}).to_batches(
        max_chunksize=6
    )
    reduced = pa.Table.from_batches(reduce_sorted_groups(batches, sum_by_key))
    assert reduced.to_pydict() == {"key": [1, 2, 3, 4], "total": [1, 100, 2, 1]}
    assert max(batch_sizes) == 7


@pytest.fixture(scope="module")
def cloud(spark):
    """Return unit vectors, a DataFrame and a neighbor graph for random data with many duplicates and a tight cluster."""
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(4_000, 24))
    matrix[:600] = matrix[0]
    matrix[600:900] = matrix[600] + 0.05 * rng.normal(size=(300, 24))
    matrix = matrix.astype(np.float32).astype(float)
    vectors_df = filter_finite_vectors(
        make_dataframe(spark, list(enumerate(matrix.tolist())), EMBEDDINGS_SCHEMA)
    )
    vectors_df = with_conflicting_columns(vectors_df, "node rank score")
    return (
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True),
        vectors_df,
        NeighborGraph.build(vectors_df),
    )


def test_search_meets_recall_target_and_returns_exact_cosines(cloud):
    unit_vectors, vectors_df, graph = cloud
    result = rows(graph.search(vectors_df.filter("vec_id % 20 = 0"), 5, beam=32))
    assert [row[:2] for row in result] == [
        (query, rank) for query in range(0, 4_000, 20) for rank in range(1, 6)
    ]
    assert [row[2] for row in result[:10]] == [1, 2, 3, 4, 5, 0, 1, 2, 3, 4]
    cosines = [
        unit_vectors[query] @ unit_vectors[neighbor] for query, _, neighbor, _ in result
    ]
    assert [row[3] for row in result] == pytest.approx(cosines, abs=1e-12)
    kth_scores = {
        query: np.sort(unit_vectors @ unit_vectors[query])[-6]
        for query in range(0, 4_000, 20)
    }
    assert (
        np.mean([score >= kth_scores[query] - 1e-12 for query, _, _, score in result])
        >= 0.95
    )
    assert graph.nodes.selectExpr("max(size(links))").first()[0] <= 2 * graph.degree


def test_search_without_broadcast_returns_same_results_for_unseen_queries(
    spark, cloud, tmp_path
):
    unit_vectors, _, original_graph = cloud
    original_graph.save(str(tmp_path))
    graph = NeighborGraph.load(spark, str(tmp_path))
    query_vectors = np.random.default_rng(5).normal(size=(20, 24))
    queries_df = filter_finite_vectors(
        make_dataframe(
            spark, list(enumerate(query_vectors.tolist(), 10_000)), EMBEDDINGS_SCHEMA
        )
    )
    broadcast_result = rows(graph.search(queries_df, 5, beam=32))
    assert rows(graph.search(queries_df, 5, beam=32, sent_bytes=0)) == broadcast_result
    assert (
        np.mean(
            [
                neighbor
                in np.argsort(unit_vectors @ query_vectors[query - 10_000])[-5:]
                for query, _, neighbor, _ in broadcast_result
            ]
        )
        >= 0.9
    )


def test_replicating_hot_shards_preserves_results(cloud, monkeypatch):
    _, vectors_df, graph = cloud
    monkeypatch.setattr(graph_walk, "SHARD_QUERIES", 30)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    assert rows(graph.search(queries_df, 1, beam=6, sent_bytes=0)) == rows(
        graph.search(queries_df, 1, beam=6)
    )


def test_large_graph_is_built_and_searched_without_cross_shard_edges(
    spark, cloud, tmp_path
):
    unit_vectors, vectors_df, unsharded_graph = cloud
    NeighborGraph.build(vectors_df, shard_bytes=600_000).save(str(tmp_path))
    graph = NeighborGraph.load(spark, str(tmp_path))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert graph.shards == 3
    assert (
        graph.nodes.filter(
            "size(links) > 0 AND forall(links, link -> link % 3 = node % 3)"
        ).count()
        == unsharded_graph.size
    )

    result = rows(graph.search(queries_df, 5, beam=24))
    assert [row[:2] for row in result] == [
        (query, rank) for query in range(0, 4_000, 20) for rank in range(1, 6)
    ]
    assert [row[3] for row in result] == pytest.approx(
        [unit_vectors[row[0]] @ unit_vectors[row[2]] for row in result], abs=1e-12
    )
    kth_scores = {
        query: np.sort(unit_vectors @ unit_vectors[query])[-6]
        for query in range(0, 4_000, 20)
    }
    assert (
        np.mean([score >= kth_scores[query] - 1e-12 for query, _, _, score in result])
        >= 0.95
    )


def test_shard_search_output_size_is_independent_of_beam_width():
    ring = [
        (node, [math.cos(node / 200), math.sin(node / 200)], [node % 500 + 1])
        for node in range(1, 501)
    ]
    shard = graph_walk.Shard.of(
        make_arrow_table(ring, "node BIGINT, unit ARRAY<FLOAT>, links ARRAY<BIGINT>"), 2
    )
    query = make_arrow_table(
        [(7, [-1.0, 0.0], -1)], "query_id BIGINT, aim ARRAY<FLOAT>, node BIGINT"
    )
    narrow_result, wide_result = (
        shard.search(query, graph_walk.BeamSearchConfig(1, width, wanted=3))
        for width in (3, 300)
    )
    assert (
        narrow_result["nodes"].to_pylist()
        == wide_result["nodes"].to_pylist()
        == [[500, 499, 498]]
    )
    assert wide_result.nbytes == narrow_result.nbytes < 100


def test_search_visits_small_fraction_of_nodes(cloud):
    _, vectors_df, graph = cloud
    visits_df = graph.visits(vectors_df.filter("vec_id % 20 = 0"), beam=24)
    assert visits_df.selectExpr("avg(visits)").first()[0] < graph.size / 4


def test_measured_recall_matches_brute_force(spark, cloud):
    unit_vectors, vectors_df, graph = cloud
    sparse_graph = replace(
        graph,
        nodes=graph.nodes.selectExpr("node", "unit", "slice(links, 3, 1) AS links"),
    )
    queries_df = vectors_df.filter("vec_id >= 3980")
    result = rows(sparse_graph.search(queries_df, 5))
    hits = Counter(
        query
        for query, _, neighbor, _ in result
        if neighbor in np.argsort(unit_vectors @ unit_vectors[query])[-6:]
    )
    assert 0 < hits.total() < 100
    assert rows(sparse_graph.recall(queries_df, 5)) == [
        (query, hits[query] / 5) for query in range(3_980, 4_000)
    ]


def test_beam_is_widened_until_recall_target_is_met(spark, cloud):
    unit_vectors, _, graph = cloud
    query_vectors = np.random.default_rng(6).normal(size=(400, 24))
    queries_df = filter_finite_vectors(
        make_dataframe(
            spark, list(enumerate(query_vectors.tolist(), 10_000)), EMBEDDINGS_SCHEMA
        )
    )
    sparse_graph = replace(
        graph,
        nodes=graph.nodes.selectExpr("node", "unit", "slice(links, 1, 12) AS links"),
    )
    kth_scores = np.sort(query_vectors @ unit_vectors.T)[:, -5] / np.linalg.norm(
        query_vectors, axis=1
    )

    def measure_recall(beam_width):
        result = rows(sparse_graph.search(queries_df, 5, beam_width))
        return np.mean(
            [
                score >= kth_scores[query - 10_000] - 1e-6
                for query, _, _, score in result
            ]
        )

    assert (
        measure_recall(8)
        < 0.9
        <= measure_recall(sparse_graph.sufficient_beam(queries_df, 5, beam=8))
    )


def test_edgeless_graph_warns_and_falls_back_to_exact_search(cloud, caplog):
    unit_vectors, vectors_df, graph = cloud
    edgeless_graph = replace(
        graph,
        nodes=graph.nodes.selectExpr("node", "unit", "slice(links, 1, 0) AS links"),
    )
    result_df = edgeless_graph.search(
        vectors_df.filter("vec_id >= 3980"),
        5,
        edgeless_graph.sufficient_beam(vectors_df, 5),
    )
    expected = [
        neighbor
        for query in range(3_980, 4_000)
        for neighbor in np.argsort(-unit_vectors @ unit_vectors[query])[1:6]
    ]
    assert [row[2] for row in rows(result_df)] == expected
    assert "Recall stays at" in caplog.text


@pytest.fixture(scope="module")
def crowd(spark):
    """Return unit vectors, a DataFrame and a neighbor graph for 3,000 near-duplicate and 1,000 random vectors."""
    rng = np.random.default_rng(9)
    matrix = rng.normal(size=(4_000, 24))
    matrix[:3_000] = matrix[0] + 0.0005 * rng.normal(size=(3_000, 24))
    matrix = matrix.astype(np.float32).astype(float)
    vectors_df = filter_finite_vectors(
        make_dataframe(spark, list(enumerate(matrix.tolist())), EMBEDDINGS_SCHEMA)
    )
    return (
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True),
        vectors_df,
        NeighborGraph.build(vectors_df),
    )


def test_search_finds_true_neighbors_among_near_duplicates(crowd):
    unit_vectors, vectors_df, graph = crowd
    result = rows(graph.search(vectors_df.filter("vec_id < 200"), 5))
    recall = (
        sum(
            neighbor in np.argsort(unit_vectors @ unit_vectors[query])[-6:]
            for query, _, neighbor, _ in result
        )
        / 1_000
    )
    assert recall >= 0.99


def test_recall_check_detects_misses_among_near_duplicates(crowd, caplog):
    _, vectors_df, graph = crowd
    edgeless_graph = replace(
        graph,
        nodes=graph.nodes.selectExpr("node", "unit", "slice(links, 1, 0) AS links"),
    )
    edgeless_graph.sufficient_beam(vectors_df.filter("vec_id < 200"), 5)
    assert "Recall stays at" in caplog.text


def test_returns_all_candidates_when_fewer_than_k(spark, tmp_path):
    embeddings = [
        *[(0, [2.0, 0.0])] * 2,
        (3, [0.0, 1.0]),
        (1, [0.0, -4.0]),
        (2, [-1.0]),
        (50, [0.0, 0.0]),
        (4, []),
    ]
    result_df = jobs.nearest_neighbors(
        spark, write_corpus(tmp_path, embeddings=embeddings + INVALID_EMBEDDINGS)
    )
    assert rows(result_df) == [(0, 1, 1, 0.0), (0, 2, 3, 0.0), (0, 3, 2, -1.0)]


@pytest.mark.parametrize("embeddings", [[], [(0, [1.0])]])
@pytest.mark.parametrize("job", [jobs.highest_inner_products, jobs.nearest_neighbors])
def test_returns_no_rows_without_candidates(spark, tmp_path, job, embeddings):
    assert rows(job(spark, write_corpus(tmp_path, embeddings=embeddings))) == []

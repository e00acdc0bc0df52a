"""Test PageRank reference values, pipeline stages, persisted output and checkpoint recovery."""

from functools import partial
from pathlib import Path

import numpy as np
import pytest

from linkloom.operators import pagerank, walks
from linkloom.operators.graph import Graph
from linkloom.plans import ranking
from linkloom.queries.graphs_sql import SELECT_EDGES
from linkloom.queries.ranking import pagerank_stationary
from linkloom.sources import schemas
from linkloom.sources.scratch import create_literal_df
from linkloom.sources.steps import STEPS_PER_PLAN
from tests import dense_models
from tests.comparison import assert_same_rows, to_sorted_rows, run_sql
from tests.samples import (
    ASYMMETRIC_GRAPH,
    TWO_CLIQUES,
    remove_metadata_files,
    read_text,
    list_step_files,
    write_text,
)

# PageRank oscillates on a star graph, which prevents early convergence.
STAR_GRAPH = [edge for spoke in "abcd" for edge in (("hub", spoke), (spoke, "hub"))]
CLIQUE_RANKS = dense_models.compute_pagerank_steps(TWO_CLIQUES, 3)
# In step 1, vertex 4 receives (4/4 + 1/3) * 1/8 before damping, a third more than its initial rank.
CLIQUE_RANK_DELTAS = [0.85 / 8 / 3, dense_models.max_rank_delta(*CLIQUE_RANKS[1:3])]


@pytest.fixture
def cliques(tmp_path):
    nodes = [
        (asin, title, "further", "fields")
        for asin, title in zip("12345678", "ABCDEFGH")
    ]
    return write_text(tmp_path / "edges", TWO_CLIQUES), write_text(
        tmp_path / "nodes", nodes
    )


def assert_clique_ranks(out_dir, steps: int):
    lines = read_text(Path(out_dir, "ranks"))
    assert lines[0][::2] == ["4", "D"] and lines == sorted(
        lines, key=lambda line: -float(line[1])
    )
    assert {asin: float(rank) for asin, rank, _ in lines} == pytest.approx(
        CLIQUE_RANKS[steps]
    )


def test_full_job_converges_in_two_steps(spark, cliques, tmp_path):
    edges_path, nodes_path = cliques
    assert (
        ranking.rank_graph(spark, edges_path, f"{tmp_path}/out", nodes_path)
        .first()
        .steps_run
        == 2
    )
    assert_clique_ranks(tmp_path / "out", steps=2)
    expected_checkpoints = {
        "vertices",
        "num_vertices",
        "clashes",
        "start",
        "matrix",
        "step=1",
        "step=2",
    }
    assert set(list_step_files(tmp_path / "out")) == expected_checkpoints


def test_run_stops_at_converged_step_within_plan(spark):
    result = pagerank.run_pagerank(
        Graph.of(create_literal_df(spark, TWO_CLIQUES, schemas.EDGES))
    )
    assert (result.steps_run, result.converged) == (2, True)
    assert dict(to_sorted_rows(result.ranks)) == pytest.approx(CLIQUE_RANKS[2])


def test_multi_plan_run_stops_at_first_converged_step(spark):
    hub_rank, steps = 0.2, 1
    while abs((next_rank := 0.03 + 0.85 * (1 - hub_rank)) - hub_rank) >= 0.03:
        hub_rank, steps = next_rank, steps + 1
    result = pagerank.run_pagerank(
        Graph.of(create_literal_df(spark, STAR_GRAPH, schemas.EDGES)), max_steps=50
    )
    assert result.steps_run == steps > 2 * STEPS_PER_PLAN
    assert dict(to_sorted_rows(result.ranks))["hub"] == pytest.approx(next_rank)


def test_edge_weights_are_equivalent_to_duplicate_edges(spark, tmp_path):
    weighted_edges = [(*edge, 1) for edge in STAR_GRAPH] + [
        ("hub", "a", 2),
        ("a", "b", 0),
        ("a", "c", "NaN"),
        ("a", "d", ""),
    ]
    duplicated_edges = STAR_GRAPH + [("hub", "a")] * 2
    run_ranking = partial(ranking.rank_graph, spark, max_steps=1)
    assert_same_rows(
        run_ranking(
            write_text(tmp_path / "weighted", weighted_edges),
            f"{tmp_path}/by_weight",
            weighted=True,
        ),
        run_ranking(
            write_text(tmp_path / "copies", duplicated_edges), f"{tmp_path}/by_copies"
        ),
    )


def test_one_shot_job_runs_three_steps(spark, cliques, tmp_path):
    ranking.rank_graph_once(spark, *cliques, f"{tmp_path}/out")
    assert_clique_ranks(tmp_path / "out", steps=3)


def test_stages_chain_through_text_files(spark, cliques, tmp_path):
    edges_path, nodes_path = cliques
    out_dir = f"{tmp_path}/out"
    ranking.prepare_ranking(spark, edges_path, out_dir)
    assert read_text(f"{out_dir}/num_vertices") == [["8"]]
    for max_diff in CLIQUE_RANK_DELTAS:
        ranking.step_ranking(
            spark, f"{out_dir}/matrix", f"{out_dir}/vector", out_dir, num_vertices=8
        )
        assert float(read_text(f"{out_dir}/max_diff")[0][0]) == pytest.approx(
            max_diff, abs=1e-8
        )
    ranking.finish_ranking(spark, f"{out_dir}/vector", nodes_path, out_dir)
    assert_clique_ranks(out_dir, steps=2)
    assert (
        ranking.refresh_ranks(spark, edges_path, f"{out_dir}/vector", out_dir).steps_run
        == 1
    )
    assert len(read_text(f"{out_dir}/vector")) == 8


def test_asymmetric_graph_ranks_match_reference(spark):
    graph = Graph.of(create_literal_df(spark, ASYMMETRIC_GRAPH, schemas.EDGES))
    vectors = dense_models.compute_pagerank_steps(ASYMMETRIC_GRAPH, 3)
    assert (
        dense_models.max_rank_delta(*vectors[:2])
        >= 0.15 / 11
        > dense_models.max_rank_delta(*vectors[1:3])
    )
    assert dict(to_sorted_rows(pagerank.run_pagerank(graph).ranks)) == pytest.approx(
        vectors[2]
    )
    assert dict(to_sorted_rows(pagerank.rank_in_fixed_steps(graph))) == pytest.approx(
        vectors[3]
    )


def test_vertex_without_ranked_predecessor_is_dropped(spark):
    edges_df = create_literal_df(
        spark, [("x", "a"), ("a", "b"), ("b", "c"), ("c", "b")], schemas.EDGES
    )
    b, c = 0.05 + 0.85 * 2 / 3, 0.05 + 0.85 / 3
    assert_same_rows(
        pagerank.run_pagerank(Graph.of(edges_df), max_steps=1).ranks,
        [("b", b / (b + c)), ("c", c / (b + c))],
    )


def test_paused_run_resumes_from_checkpoints(spark, tmp_path):
    edges_path = write_text(tmp_path / "edges", STAR_GRAPH)
    out_dir = tmp_path / "out"
    assert (
        ranking.rank_graph(spark, edges_path, str(out_dir), max_steps=4, pause_after=2)
        is None
    )
    assert not (out_dir / "ranks").exists()
    files_before_resume = list_step_files(out_dir)

    resumed_df = ranking.rank_graph(spark, edges_path, str(out_dir), max_steps=4)
    assert files_before_resume.items() < list_step_files(out_dir).items()
    assert_same_rows(
        resumed_df,
        ranking.rank_graph(spark, edges_path, f"{tmp_path}/unbroken", max_steps=4),
    )


def test_run_recovers_from_directories_with_only_part_files(spark, cliques, tmp_path):
    (edges_path, nodes_path), out_dir = cliques, tmp_path / "out"
    ranking.rank_graph(spark, edges_path, str(out_dir), nodes_path)
    remove_metadata_files(
        out_dir / "resume" / "step=1", out_dir / "steps", out_dir / "ranks"
    )
    ranking.rank_graph(spark, edges_path, str(out_dir), nodes_path)
    assert_clique_ranks(out_dir, steps=2)


def test_step_outputs_are_readable_by_stages_and_overwritten_by_shorter_rerun(
    spark, cliques, tmp_path
):
    (edges_path, nodes_path), out_dir, stage_dir = (
        cliques,
        tmp_path / "out",
        f"{tmp_path}/stage",
    )
    ranking.rank_graph(spark, edges_path, str(out_dir), nodes_path)
    max_diffs = [
        (int(step), float(diff)) for step, diff in read_text(out_dir / "max_diffs")
    ]
    assert_same_rows(max_diffs, list(enumerate(CLIQUE_RANK_DELTAS, 1)))
    ranking.finish_ranking(spark, f"{out_dir}/steps/step=2", nodes_path, stage_dir)
    assert_clique_ranks(stage_dir, steps=2)
    ranking.prepare_ranking(spark, edges_path, stage_dir)
    next_step_df = ranking.step_ranking(
        spark,
        f"{stage_dir}/matrix",
        f"{out_dir}/steps/step=1",
        stage_dir,
        num_vertices=8,
    )
    assert dict(to_sorted_rows(next_step_df.drop("max_diff"))) == pytest.approx(
        CLIQUE_RANKS[2]
    )

    ranking.rank_graph(
        spark, write_text(tmp_path / "pair", STAR_GRAPH[:2]), str(out_dir)
    )
    assert [step.name for step in (out_dir / "steps").glob("step=*")] == ["step=1"]


def test_checkpoints_are_invalidated_when_settings_or_edges_change(spark, tmp_path):
    def compute_hub_rank(**settings):
        ranking.rank_graph(
            spark, f"{tmp_path}/edges", f"{tmp_path}/out", max_steps=1, **settings
        )
        return float(dict(read_text(tmp_path / "out" / "ranks"))["hub"])

    write_text(tmp_path / "edges", STAR_GRAPH)
    assert compute_hub_rank() == pytest.approx(0.03 + 0.85 * 0.8)
    assert compute_hub_rank(damping=0.5) == pytest.approx(0.1 + 0.5 * 0.8)
    write_text(tmp_path / "edges", STAR_GRAPH[:2])
    assert compute_hub_rank(damping=0.5) == pytest.approx(0.5)
    assert len(read_text(tmp_path / "out" / "ranks")) == 2


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_stationary_ranks_solve_linear_system(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edges = to_sorted_rows(run_sql(SELECT_EDGES, data_dir))
    index = {
        asin: i for i, asin in enumerate({vertex for edge in edges for vertex in edge})
    }
    adjacency = np.zeros((len(index), len(index)))
    for src, dst in edges:
        adjacency[index[dst], index[src]] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    teleport = np.full(len(index), 0.15 / len(index))
    exact_ranks = np.linalg.solve(
        np.eye(len(index)) - 0.85 * adjacency / adjacency.sum(axis=0), teleport
    )

    ranks = dict(to_sorted_rows(pagerank_stationary(spark, data_dir)))
    assert ranks.keys() == index.keys() and min(ranks.values()) > 0
    assert sum(ranks.values()) == pytest.approx(1)
    assert sum(abs(ranks[asin] - exact_ranks[i]) for asin, i in index.items()) <= 0.001


def test_stationary_ranks_raise_on_non_convergence(spark):
    edges_df = create_literal_df(
        spark, [("a", "b", float("nan")), ("b", "a", 1.0)], schemas.WEIGHTED_EDGES
    )
    with pytest.raises(ArithmeticError):
        walks.stationary_ranks(Graph.of(edges_df), damping=0.1, max_error=0.5)

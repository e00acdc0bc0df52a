"""Queries that run a full job also write the output of each step."""

import pytest

from linkloom.queries import clustering, ranking


@pytest.mark.parametrize(
    "module, query",
    [
        (ranking, ranking.pagerank_converged),
        (ranking, ranking.pagerank_resume),
        (clustering, clustering.markov_clusters),
        (clustering, clustering.markov_clusters_resume),
    ],
)
def test_every_step_is_written_with_product_ids(
    spark, small_tables, tmp_path, monkeypatch, module, query
):
    # NOTE: The patched attribute must match the name under which the module imports scratch_path.
    monkeypatch.setattr(module, "scratch_path", lambda *_: str(tmp_path / "job"))
    query(spark, small_tables)
    steps_df = spark.read.parquet(str(tmp_path / "job" / "steps"))
    step_numbers = sorted(
        row.step for row in steps_df.select("step").distinct().collect()
    )
    assert len(step_numbers) > 2 and step_numbers == list(
        range(1, len(step_numbers) + 1)
    )
    assert steps_df.dtypes[0][1] == "string"

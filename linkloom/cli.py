"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from typing import get_args, get_origin

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkloom.plans import clustering, crawling, models, ranking, upkeep
from linkloom.queries.catalog import run_query
from linkloom.session import build_session
from linkloom.sources.scratch import release_scratch
from linkloom.streaming import links, products

JOBS = (
    crawling.scrape,
    crawling.export_records,
    crawling.list_frontier,
    crawling.record_prices,
    crawling.validate_feed,
    crawling.build_graph,
    ranking.rank_graph,
    ranking.rank_graph_once,
    ranking.rank_feed,
    ranking.rank_pages,
    ranking.refresh_ranks,
    ranking.prepare_ranking,
    ranking.step_ranking,
    ranking.finish_ranking,
    clustering.cluster_graph,
    clustering.cluster_graph_once,
    clustering.cluster_feed,
    clustering.prepare_clustering,
    clustering.step_clustering,
    clustering.finish_clustering,
    clustering.describe_clusters,
    clustering.group_products,
    upkeep.merge_nodes,
    upkeep.merge_edges,
    upkeep.symmetrize,
    upkeep.sample,
    models.predict_links,
    models.predict_ratings,
    models.embed_products,
    products.track_clean_products,
    products.track_latest_products,
    products.track_progress,
    links.track_graph,
    links.track_frontier,
    links.track_in_links,
    run_query,
)


def build_arg_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linkloom", description="Link-graph analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "'")
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argparse_kwargs(parameter)
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, awaiting termination if it starts a streaming query."""
    options = dict(vars(args))
    result = options.pop("job")(spark, **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    args = build_arg_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("linkloom").setLevel(logging.INFO)
    with build_session(f"linkloom {args.job.__name__}") as spark:
        try:
            run(spark, args)
        finally:
            release_scratch(spark)


def _argparse_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": argparse.BooleanOptionalAction, "default": parameter.default}
    value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    kwargs = {
        "type": value_type,
        "nargs": "+" if get_origin(parameter.annotation) is Sequence else None,
    }
    if parameter.default is parameter.empty:
        return {**kwargs, "required": True}
    return {**kwargs, "default": parameter.default, "help": "default: %(default)r"}

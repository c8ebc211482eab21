"""Command-line interface: ``python -m tallymill <job> ...``.

Each job function is exposed as a subcommand. Positional parameters become arguments, keyword-only
parameters become options, and the docstring becomes the help text.
"""

import argparse
import inspect
import sys
import types
import typing
from collections.abc import Callable, Sequence

import tallymill
from tallymill.jobs import (
    corrections,
    deliveries,
    digits,
    employees,
    films,
    matrices,
    points,
    products,
    sorting,
    trips,
    videos,
    words,
)
from tallymill.queries import catalogue
from tallymill.session import build_session
from tallymill.streaming import centres, records, totals
from tallymill.streaming.feed import Feed, Pace

JOBS: list[Callable] = [
    employees.high_earners,
    employees.top_earners,
    employees.load_employees,
    employees.export_employees,
    products.product_lookup,
    products.product_code_join,
    products.load_relations,
    films.genre_counts,
    films.genre_count_tuples,
    films.top_movies,
    films.load_films,
    trips.weekday_trips,
    trips.weekday_trip_tuples,
    trips.load_trips,
    videos.top_categories,
    videos.load_videos,
    videos.summarise_videos,
    words.word_counts,
    matrices.add_matrices,
    matrices.multiply_matrices,
    matrices.multiply_in_stages,
    matrices.sum_partial_products,
    matrices.multiply_sized,
    matrices.load_matrices,
    points.cluster_points,
    points.cluster_points_resumably,
    points.load_points,
    points.learn_point_centres,
    digits.error_sweep,
    digits.load_bitmaps,
    digits.train_digit_model,
    digits.predict_digits,
    sorting.rating_history,
    sorting.order_cells,
    deliveries.merge_weekday_totals,
    deliveries.merge_movie_means,
    corrections.merge_corrected_delivery,
    totals.stream_word_counts,
    totals.stream_weekday_trips,
    totals.stream_matrix_sum,
    totals.stream_daily_ratings,
    totals.stream_top_movies,
    records.stream_high_earners,
    records.stream_product_lookup,
    records.stream_digit_predictions,
    centres.stream_centres,
    catalogue.run_query,
]


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="tallymill", description=tallymill.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
    subparsers.choices["run-query"].epilog = catalogue.describe_queries()
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    job_args = vars(build_parser().parse_args(argv))
    job = job_args.pop("job")
    if "every" in job_args:
        job_args["pace"] = Pace(job_args.pop("every"), job_args.pop("files_per_batch"))
    try:
        result = job(build_session(f"tallymill {job.__name__}"), **job_args)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        print(f"tallymill: {error}", file=sys.stderr)
        return 1
    if isinstance(result, Feed):
        result.wait()
    return 0


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    default = parameter.default
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    option = "--" + parameter.name.replace("_", "-")
    if parameter.kind is not parameter.KEYWORD_ONLY:
        subparser.add_argument(parameter.name, type=param_type)
    elif param_type is Pace:
        subparser.add_argument(
            "--every", help="keep running and look for files at this interval"
        )
        subparser.add_argument(
            "--files-per-batch", type=int, default=default.files_per_batch
        )
    elif param_type is bool:
        subparser.add_argument(option, action="store_true")
    elif typing.get_origin(param_type) is list:
        subparser.add_argument(option, nargs="+")
    else:
        subparser.add_argument(
            option, type=param_type, default=default, help=f"default: {default}"
        )

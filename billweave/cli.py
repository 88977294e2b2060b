"""Clean a services firm's business feeds, report on its clients and maintain its property graph."""

import argparse
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from billweave import plans
from billweave.batch import (
    HIGHEST_BILLED_REPORT_NAME,
    HIGHEST_ROI_REPORT_NAME,
    HOURS_NO_LOCATION_EXTRACT_NAME,
    PROJECTS_EXTRACT_NAME,
    run_batch,
)
from billweave.graph import database
from billweave.graph.store import STORE_FOLDER, GraphStore
from billweave.session import build_session
from billweave.sources.paths import join_path
from billweave.sources.schemas import FEEDS
from billweave.sources.scratch import scratch_scope
from billweave.sources.tables import write_table

Job = Callable[..., DataFrame]

# Unlike a command-line argument, an environment variable is not visible in the process list.
PASSWORD_ENV_VAR = "BILLWEAVE_GRAPH_PASSWORD"

# Job parameters of these types can be set from the command line.
_OPTION_PARSERS = {int: int, float: float, str: str, date: date.fromisoformat}


def find_jobs() -> dict[str, Job]:
    """Return the public functions of the modules in ``billweave.plans``, keyed by name."""
    modules = [
        import_module(f"{plans.__name__}.{info.name}")
        for info in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exceptions propagate, so the process exits with a non-zero status on failure."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("billweave").setLevel(logging.INFO)
    try:
        with scratch_scope():
            arguments.action(arguments)
    except argparse.ArgumentTypeError as error:
        parser.error(str(error))


def _list(_: argparse.Namespace) -> None:
    for name, job in sorted(find_jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _describe(arguments: argparse.Namespace) -> None:
    print(inspect.getdoc(arguments.job))
    for name, option in _get_job_options(arguments.job).items():
        print(f"  --set {name}={option.default}")


def _run(arguments: argparse.Namespace) -> None:
    job = arguments.job
    job_kwargs = _parse_job_options(job, dict(arguments.set))
    if "out_dir" in inspect.signature(job).parameters:
        job_kwargs["out_dir"] = arguments.out_dir
    result = job(_create_session(arguments), arguments.data_dir, **job_kwargs)
    if arguments.out_dir:
        result = write_table(result, arguments.out_dir, f"{job.__name__}_result")
    result.show(arguments.rows)


def _batch(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    run = run_batch(spark, arguments.input_dir, arguments.out_dir, dict(arguments.file))
    for name in (
        PROJECTS_EXTRACT_NAME,
        HOURS_NO_LOCATION_EXTRACT_NAME,
        HIGHEST_BILLED_REPORT_NAME,
        HIGHEST_ROI_REPORT_NAME,
    ):
        print(name)
        run.outputs[name].show(arguments.rows, truncate=60)
    run.summary.show(len(run.outputs), truncate=False)


def _load_database(arguments: argparse.Namespace) -> None:
    if PASSWORD_ENV_VAR not in os.environ:
        raise argparse.ArgumentTypeError(
            f"put the database password into {PASSWORD_ENV_VAR}"
        )
    connect = database.bolt(
        arguments.uri, arguments.user, os.environ[PASSWORD_ENV_VAR], arguments.database
    )
    spark = _create_session(arguments)
    graph = GraphStore(spark, join_path(arguments.out_dir, STORE_FOLDER)).last_rebuilt()
    if arguments.wipe:
        database.wipe(connect)
    outbox_dir = join_path(arguments.out_dir, database.OUTBOX_FOLDER)
    database.load(
        spark,
        lambda: graph,
        outbox_dir,
        connect,
        arguments.connections,
        not arguments.wipe,
    ).show(arguments.rows)


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(arguments.master, dict(arguments.conf))


def _get_job_options(job: Job) -> dict[str, inspect.Parameter]:
    return {
        name: param
        for name, param in inspect.signature(job).parameters.items()
        if param.annotation in _OPTION_PARSERS
    }


def _parse_job_options(job: Job, raw_options: Mapping[str, str]) -> dict:
    options = _get_job_options(job)
    if unknown := sorted(raw_options.keys() - options.keys()):
        raise argparse.ArgumentTypeError(
            f"there is no option {unknown[0]!r}; see 'billweave describe {job.__name__}'"
        )
    try:
        return {
            name: _OPTION_PARSERS[options[name].annotation](text)
            for name, text in raw_options.items()
        }
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    repeatable = {"action": "append", "default": []}
    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default spark-submit decides",
    )
    spark_parser.add_argument(
        "--conf",
        type=_assignment,
        metavar="NAME=VALUE",
        help="a Spark setting",
        **repeatable,
    )
    spark_parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows to show of a table (default: 20)",
    )

    parser = argparse.ArgumentParser(prog="billweave", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(action=_list)

    describe_parser = subparsers.add_parser(
        "describe", help="say what a job does, and which options it has"
    )
    describe_parser.add_argument("job", type=_job, help="a name from 'billweave list'")
    describe_parser.set_defaults(action=_describe)

    run_parser = subparsers.add_parser(
        "run", parents=[spark_parser], help="run one job and show its result"
    )
    run_parser.add_argument("job", type=_job, help="a name from 'billweave list'")
    run_parser.add_argument("data_dir", help="folder holding the input tables")
    run_parser.add_argument(
        "out_dir", nargs="?", help="folder for the job's tables and for <job>_result"
    )
    run_parser.add_argument(
        "--set",
        type=_assignment,
        metavar="NAME=VALUE",
        help="an option of the job",
        **repeatable,
    )
    run_parser.set_defaults(action=_run)

    batch_parser = subparsers.add_parser(
        "batch",
        parents=[spark_parser],
        help="from four CSV feeds to extracts, answers and graph",
    )
    batch_parser.add_argument(
        "input_dir", help=f"folder holding {', '.join(f'{name}.csv' for name in FEEDS)}"
    )
    batch_parser.add_argument("out_dir", help="folder whose outputs are overwritten")
    batch_parser.add_argument(
        "--file",
        type=_feed_file,
        metavar="FEED=NAME",
        help="a feed's own file name",
        **repeatable,
    )
    batch_parser.set_defaults(action=_batch)

    load_parser = subparsers.add_parser(
        "load-database",
        parents=[spark_parser],
        help="send a rebuilt graph to a graph database",
    )
    load_parser.add_argument(
        "out_dir",
        help="output folder of a batch run or rebuild; a load that stopped there is resumed",
    )
    load_parser.add_argument("uri", help="the database's Bolt address")
    load_parser.add_argument(
        "user", help=f"who logs in, with the password in {PASSWORD_ENV_VAR}"
    )
    load_parser.add_argument(
        "--database", help="which database on that server; by default the user's own"
    )
    load_parser.add_argument(
        "--wipe", action="store_true", help="first delete what earlier loads put there"
    )
    load_parser.add_argument(
        "--connections",
        type=int,
        default=database.DEFAULT_CONNECTIONS,
        help="how many to use at once",
    )
    load_parser.set_defaults(action=_load_database)
    return parser


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return name, value


def _feed_file(text: str) -> tuple[str, str]:
    feed, file_name = _assignment(text)
    if feed not in FEEDS:
        raise argparse.ArgumentTypeError(f"{feed!r} is not one of {', '.join(FEEDS)}")
    return feed, file_name


def _job(name: str) -> Job:
    jobs = find_jobs()
    if name not in jobs:
        raise argparse.ArgumentTypeError(
            f"there is no job {name!r}; see 'billweave list'"
        )
    return jobs[name]

"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss, and gives Spark accurate size
statistics for planning downstream joins.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import partial, wraps
from typing import ParamSpec
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from billweave.session import run_concurrently
from billweave.sources.paths import resolve_hadoop_path, join_path

Arguments = ParamSpec("Arguments")


@dataclass
class _ScratchTable:
    rows: DataFrame
    path: str
    scope: object


# Tables written by this process, keyed by DataFrame identity. Only these are ever deleted.
_scratch_tables: dict[int, _ScratchTable] = {}
_current_scope: ContextVar[object] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="billweave-"))
    return context.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, *subfolders: str
) -> str:
    """Return a job's output path under ``out_dir``, which defaults to a unique path in the checkpoint directory."""
    return join_path(
        out_dir or join_path(get_shared_folder(spark), "billweave-output", uuid4().hex),
        *subfolders,
    )


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write the rows to a scratch table and return a DataFrame that reads it back.

    The result uses the input's session unless ``spark`` is given.
    """
    spark = spark or rows.sparkSession
    path = join_path(get_shared_folder(spark), "billweave-scratch", uuid4().hex)
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _scratch_tables[id(materialized)] = _ScratchTable(
        materialized, path, _current_scope.get()
    )
    return materialized


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    write_tasks = {i: partial(materialize, df) for i, df in enumerate(tables)}
    return list(run_concurrently(tables[0].sparkSession, write_tasks).values())


def materialize_counted(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize and count the rows in one pass. If ``condition`` is given, count only matching rows."""
    observation = Observation()
    count_expr = count("*") if condition is None else count_if(condition)
    materialized = materialize(rows.observe(observation, count_expr.alias("rows")))
    return materialized, observation.get["rows"]


def union_scratch_tables(tables: list[DataFrame]) -> DataFrame:
    """Union any number of scratch tables with the same schema in a single scan."""
    paths = [_scratch_tables[id(table)].path for table in tables]
    return tables[0].sparkSession.read.schema(tables[0].schema).parquet(*paths)


def discard(*tables: DataFrame) -> None:
    """Delete scratch tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if scratch_table := _scratch_tables.pop(id(table), None):
            file_system, hadoop_path = resolve_hadoop_path(
                table.sparkSession, scratch_table.path
            )
            file_system.delete(hadoop_path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in this block on exit. Consume any results inside the block.

    Tables written by other threads are unaffected, unless the block started them with ``run_concurrently``.
    """
    token = _current_scope.set(object())
    try:
        yield
    finally:
        scoped_tables = _get_tables_in_scope()
        _current_scope.reset(token)
        discard(*[table.rows for table in scoped_tables])


def frees_scratch(
    function: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a function to delete the scratch tables it creates, except those its result depends on."""

    @wraps(function)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        parent_scope = _current_scope.get()
        with scratch_scope():
            result = function(*args, **kwargs)
            scoped_tables = _get_tables_in_scope()
            referenced_dirs = (
                {file.split("/")[-2] for file in result.inputFiles()}
                if scoped_tables
                else set()
            )
            for table in scoped_tables:
                if table.path.split("/")[-1] in referenced_dirs:
                    table.scope = parent_scope
            return result

    return wrapper


def _get_tables_in_scope() -> list[_ScratchTable]:
    return [
        table
        for table in list(_scratch_tables.values())
        if table.scope is _current_scope.get()
    ]

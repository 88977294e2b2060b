"""Running numpy over Arrow batches on the executors."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import billweave
from billweave.sources.paths import resolve_hadoop_path, join_path
from billweave.sources.scratch import get_shared_folder

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 20

_shipped_app_ids: set[str] = set()


def map_batches(
    rows: DataFrame, function: Callable[..., Batches], schema: str, **options
) -> DataFrame:
    """``mapInArrow`` with ``function(batches, **options)``, on executors that need not have billweave installed."""
    ship_package(rows.sparkSession)

    def with_options(batches):
        return function(batches, **options)

    with_options.__name__ = function.__name__
    return rows.mapInArrow(with_options, schema)


def sum_vectors(
    rows: DataFrame, vectors: Callable[[Batches], Iterable[np.ndarray]], size: int
) -> np.ndarray:
    """The sum of the integer vectors that a function makes of the rows. At most ``size`` rows are collected."""

    def partial_sums(batches: Batches) -> Batches:
        total = sum(vectors(batches), np.zeros(size, np.int64))
        slots = np.flatnonzero(total)
        yield pa.record_batch({"slot": slots, "amount": total[slots]})

    amounts = map_batches(rows, partial_sums, "slot bigint, amount bigint")
    sums = amounts.groupBy("slot").agg(F.sum("amount").alias("amount")).toArrow()
    total = np.zeros(size, np.int64)
    total[sums["slot"].to_numpy()] = sums["amount"].to_numpy()
    return total


def iter_text_slices(batches: Batches) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches into slices with about a megabyte in the column ``text``, and give each with its texts in UTF-8."""
    for batch in batches:
        slice_numbers = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // SLICE_BYTES
        )
        starts = np.flatnonzero(np.diff(slice_numbers, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            part = batch.slice(start, end - start)
            yield part, part["text"].cast(pa.large_binary()).to_pylist()


def decode(text: bytes) -> str:
    """A text as a string. Spark lets strings hold invalid UTF-8, which becomes the replacement character."""
    return text.decode("utf-8", "replace")


def list_column(arrays: list[np.ndarray]) -> pa.ListArray:
    """One list per array; there must be at least one."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def ship_package(spark: SparkSession) -> None:
    """Send this package's modules to the executors, once per application.

    A package that is itself a zip file has come through ``--py-files`` and is there already.
    """
    package = Path(billweave.__file__).parent
    application = spark.sparkContext.applicationId
    if application in _shipped_app_ids or not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(
        content, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package.rglob("*.py"):
            archive.write(module, module.relative_to(package.parent))
    path = join_path(get_shared_folder(spark), "billweave-code", f"{uuid4().hex}.zip")
    file_system, location = resolve_hadoop_path(spark, path)
    stream = file_system.create(location, False)
    try:
        stream.write(content.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(path)
    _shipped_app_ids.add(application)

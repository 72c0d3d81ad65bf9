"""Reading the text tables and small helpers that several operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscope.session import scratch_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = str.maketrans(UPPER, UPPER.lower())


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def lower_ascii(col: Column) -> Column:
    """``col`` with A-Z in lower case and every other character as it is."""
    return F.translate(col, UPPER, UPPER.lower())


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Cuts the lineage, so a lost executor costs no more than the tasks it ran,
    and every later reader sees the same rows.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_kept: dict[tuple, object] = {}


def kept_between_tasks(build: Callable) -> Callable:
    """Keep what ``build`` returns for the next tasks of a Python worker that read their rows with ``keep``.

    Word tables and compiled vocabularies take some hundred MB, and a worker serves one operator after another, so it
    keeps only one: others are freed before a new one is built.
    """
    @wraps(build)
    def kept(*args):
        key = (build, *args)
        if key not in _kept:
            _kept.clear()
            _kept[key] = build(*args)
        return _kept[key]
    return kept


def pieces(batches: Iterable[pa.RecordBatch], keep: bool = False) -> Iterator[pa.RecordBatch]:
    """A task's batches in pieces of at most 1,024 rows, so that long texts are never all held as Python objects at once.

    Unless told to ``keep`` it, the task first frees what an earlier operator kept in its worker.
    """
    if not keep:
        _kept.clear()
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            yield batch.slice(start, 1024)


def column_values(batches: Iterable[pa.RecordBatch], *names: str, keep: bool = False) -> Iterator[tuple[list, ...]]:
    """Python lists of the named columns, piece by piece."""
    for piece in pieces(batches, keep):
        yield tuple(piece.column(name).to_pylist() for name in names)

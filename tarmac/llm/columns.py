"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tarmac.session import new_work_dir, set_worker_environment


def let_workers_import(spark: SparkSession) -> None:
    """Have Python workers look for this package where this process found it."""
    set_worker_environment(spark)


@contextmanager
def scratch_tables(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that stores rows in the shared folder and reads them back, for one ``with`` block.

    Stored rows have no lineage, and Spark knows their size when it joins them. Their files are
    removed at the end of the block, so nothing that is read later may still refer to them.
    """
    folder, numbers = new_work_dir(spark, name), count()

    def stored(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{next(numbers)}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield stored
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


_kept: dict[str, object] = {}


def kept_by_worker(key: str, make: Callable[[], object]) -> object:
    """What this Python worker made for ``key``, kept from task to task.

    A worker keeps one thing at a time. It may live through many stages, and the memory that an
    earlier one filled is free for the next.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def free_name(frame: DataFrame, wanted: str) -> str:
    """``wanted``, or that with underscores added until no column of ``frame`` has the name."""
    taken = {c.lower() for c in frame.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def text_batches(texts: pd.Series, max_chars: int = 4_000_000) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``max_chars`` characters; a missing text is ''."""
    batch: list[str] = []
    chars = 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if batch and chars + len(text) > max_chars:
            yield batch
            batch, chars = [], 0
        batch.append(text)
        chars += len(text)
    if batch:
        yield batch

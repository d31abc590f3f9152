"""Helpers shared by the corpus operators: reading tables, keeping interim tables, adding columns made in Python."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rentwise.session import new_run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame written as a Parquet table in the shared checkpoint folder and read back.

    Cuts the lineage: later stages, and executors that replace lost ones, read
    the files instead of computing the rows again.
    """
    path = os.path.join(new_run_dir(frame.sparkSession, name), "rows")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def with_text_columns(
    frame: DataFrame,
    text_column: str,
    make: Callable[[pa.Array], list[pa.Array]],
    fields: list[T.StructField],
    rows: int = 256,
) -> DataFrame:
    """The frame with columns that Python makes from one of its columns.

    ``make`` gets the column's values of at most ``rows`` rows at a time and
    returns one Arrow array per field. A column of the frame that has the name
    of a new one is replaced.
    """
    names = {field.name.lower() for field in fields}
    kept = [field for field in frame.schema.fields if field.name.lower() not in names]
    # A text column that is itself replaced must still reach Python.
    source = frame.select(*[frame[f.name] for f in kept], frame[text_column].alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                columns = part.columns[: len(kept)] + make(part.column(len(kept)))
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in [*kept, *fields]])

    return source.mapInArrow(run, T.StructType([T.StructField(f.name, f.dataType) for f in kept] + fields))

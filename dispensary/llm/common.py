"""Steps the corpus jobs share: reading tables, output folders, and adding columns in Python.

Every job treats a missing text as an empty one and keeps repeated rows apart.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dispensary.sources.snapshot import shared_root
from dispensary.sources.tables import table_path


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(location, name))


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run's files, in the storage that the whole cluster shares."""
    return f"{shared_root(spark)}/dispensary/{job}/{uuid.uuid4().hex}"


def gathered(batches: Iterable[pa.RecordBatch], most_bytes: int) -> Iterator[pa.Table]:
    """The rows of a task in tables of about ``most_bytes``; one row may exceed it alone."""
    held, size = [], 0
    for batch in batches:
        step = max(1, batch.num_rows * most_bytes // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, step):
            piece = batch.slice(start, step)
            held.append(piece)
            size += piece.nbytes
            if size >= most_bytes:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


class Annotated:
    """A DataFrame whose rows gained columns, with the original columns under safe names.

    The original columns travel as in0, in1, ... so that no name of theirs can
    clash with an added one; ``restore`` brings the original table back.
    """

    def __init__(self, df: DataFrame, names: list[str]):
        self.df, self.names = df, names

    def restore(self, keep=None) -> DataFrame:
        """The original columns, of the rows where ``keep`` holds."""
        rows = self.df if keep is None else self.df.where(keep)
        return rows.select(*[f"in{i}" for i in range(len(self.names))]).toDF(*self.names)


def annotate(df: DataFrame, inputs: list[str], added: str, types: list[pa.DataType],
             kernel: Callable[[], Callable], most_bytes: int = 16 << 20) -> Annotated:
    """``df`` with columns that a Python function computes from ``inputs``, without a shuffle.

    ``kernel()`` runs once a task and returns a function from the input columns
    (Python lists) to the added columns, as lists or arrays. ``added`` declares
    them as a Spark schema string and ``types`` as Arrow types.
    """
    names = df.columns
    plain = df.toDF(*[f"in{i}" for i in range(len(names))])
    at = [names.index(c) for c in inputs]
    new = StructType.fromDDL(added)

    def run(batches):
        compute = kernel()
        for table in gathered(batches, most_bytes):
            out = compute(*[table.column(i).to_pylist() for i in at])
            for field, kind, values in zip(new.fields, types, out, strict=True):
                table = table.append_column(field.name, pa.array(values, type=kind))
            yield from table.combine_chunks().to_batches()

    return Annotated(plain.mapInArrow(run, StructType(plain.schema.fields + new.fields)), names)

"""Intermediate tables of multi-step operators."""

from __future__ import annotations

import time

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from viewlytics.session import new_work_dir


#: Folders that this process has written, by their last part, which is unique.
_written: dict[str, str] = {}


def stored(df: DataFrame, name: str, release: bool = False) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared one and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the
    steps before them. With ``release``, the shuffle files of those steps go at
    once, not when the driver's JVM happens to collect its garbage.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    _written[path.rsplit("/", 1)[-1]] = path
    if release:
        # The first collection runs the finalizers that still hold the steps, the second frees them.
        collect = df.sparkSession.sparkContext._jvm.System.gc
        collect()
        time.sleep(0.3)
        collect()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(df: DataFrame) -> None:
    """Delete the folder behind a table that :func:`stored` gave in this process. Nothing may read it any more."""
    context = df.sparkSession.sparkContext
    for folder in {file.rsplit("/", 2)[-2] for file in df.inputFiles()}:
        if path := _written.pop(folder, None):
            place = context._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(context._jsc.hadoopConfiguration()).delete(place, True)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as keep it apart from the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


KINDS = {"long": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType(),
         "binary": T.BinaryType(), "boolean": T.BooleanType(), "longs": T.ArrayType(T.LongType())}


def columns(text: str) -> T.StructType:
    """A schema from ``name kind`` pairs, usable on workers too."""
    return T.StructType([T.StructField(name, KINDS[kind]) for name, kind in map(str.split, text.split(","))])


def batch_of(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    """``rows`` as an Arrow batch with the types that Spark expects for ``schema``."""
    fields = to_arrow_schema(schema)
    values = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(values, fields)], schema=fields)

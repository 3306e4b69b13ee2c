"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import scratch_path

#: A word: a run of anything but ASCII white space (Java pattern).
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``tables``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the
    body names it (also inside nested lambdas, where Spark would otherwise
    evaluate the expression for every element)."""
    return F.transform(F.array(value), body)[0]


def texts(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id`` and the whole text (null: empty), without the other columns,
    so that extra columns of the input can never clash with derived ones."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)


def scratch(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder and
    read back: computed once, and safe when executors are lost."""
    path = scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Rows that stand for much work, such as paths of files, dealt to many
    tasks. The number is stated, or else Spark merges what looks small to it."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def open_file(path: str, mode: str = "r"):
    """Open a file of a shared store on an executor, to read or to write."""
    store, own = FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")
    if mode == "r":
        return store.open_input_stream(own)
    store.create_dir(own.rpartition("/")[0], recursive=True)
    return store.open_output_stream(own)

"""Read the stored tables and input frames by name under a root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vigil.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (a folder or ``<name>.parquet``)."""
    single = os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"
    return single


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load one table, keeping only its declared columns in declared order."""
    df = spark.read.parquet(table_path(root, name))
    schema = TABLES.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])

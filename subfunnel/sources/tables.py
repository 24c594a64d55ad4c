"""Reading the input tables.

Each input is one Parquet dataset named after the table inside a folder.
Reads go through ``spark.read.parquet`` so Catalyst prunes columns and pushes
filters into the scan; nothing here forces a schema onto the common path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subfunnel.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan the table ``name`` stored in ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_declared(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``name`` with its declared schema, failing when the stored schema differs.

    Used by the loads, which must refuse a feed whose columns or types changed.
    """
    df = read_table(spark, tables_dir, name)
    expected = [(n, t) for n, t in schemas.INPUTS[name]]
    actual = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    if actual != expected:
        missing = sorted({n for n, _ in expected} - {n for n, _ in actual})
        extra = sorted({n for n, _ in actual} - {n for n, _ in expected})
        changed = [n for (n, t) in expected if (n, t) not in actual and n not in missing]
        raise ValueError(
            f"{name}: schema differs from its declaration (missing {missing}, extra {extra}, changed {changed})"
        )
    return df


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the table ``name`` as a stream of its files, with its declared schema.

    The path is given as a glob that matches exactly the table's name, because
    the file stream source lists a folder of files but refuses a single-file
    path; the glob covers both layouts.  New files landing in a table folder
    are picked up by later micro-batches.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schemas.struct_type(schemas.INPUTS[name]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


class Tables:
    """Lazy access to the input tables of one folder, by attribute name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

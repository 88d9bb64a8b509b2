"""Publishing results: delimited files for BI tools and catalog tables.

Delimited exports are folders of part files written by the executors in
parallel; nothing is funnelled through one task unless the caller asks for
a single file with ``single_file=True``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

_CSV_TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}
#: What a quoted empty field is read as, to tell it from an empty one, which is null.
_EMPTY_TEXT = "\ue000empty"


def money_as_text(df: DataFrame, cols: list[str], scale: int = 2) -> DataFrame:
    """Render money columns as plain decimal text with ``scale`` places (never ``1.2E7``)."""
    return df.withColumns({c: F.col(c).cast(DecimalType(38, scale)).cast("string") for c in cols})


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ";",
    money: list[str] | None = None,
    single_file: bool = False,
) -> None:
    """Replace the folder at ``path`` with ``sep``-delimited text files with a header.

    Nulls are empty fields, empty text is a quoted one, quotes within text are
    doubled, and text is written untrimmed. ``money`` columns are written as
    plain decimals with two places. The files are written beside ``path`` and
    take its place when they are complete, so a failed run leaves an earlier
    export as it was, or puts it back. A replaced one is moved to ``<path>__earlier``, where it is left
    to the storage's retention policy.
    """
    out = money_as_text(df, money or [])
    if single_file:
        out = out.coalesce(1)
    run = uuid.uuid4().hex
    complete, earlier = f"{path}__incoming/{run}", f"{path}__earlier/{run}"
    out.write.options(sep=sep, **_CSV_TEXT_OPTIONS).csv(complete)
    _move(df.sparkSession, path, earlier)
    try:
        _move(df.sparkSession, complete, path)
    except Exception:
        _move(df.sparkSession, earlier, path)
        raise


def _move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, if it exists, on whatever file system it lies."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path(source)):
        files.mkdirs(path(target).getParent())
        if not files.rename(path(source), path(target)):
            raise OSError(f"could not move {source} to {target}")


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ";") -> DataFrame:
    """Read a folder written by :func:`write_delimited` back with the given schema, every value as it was written."""
    options = {"sep": sep, "emptyValue": _EMPTY_TEXT, "multiLine": "true", **_CSV_TEXT_OPTIONS}
    df = spark.read.options(**options).schema(schema).csv(path)

    def value(field: StructField) -> Column:
        if isinstance(field.dataType, StringType):
            return F.when(F.col(field.name) == _EMPTY_TEXT, "").otherwise(F.col(field.name))
        return F.col(field.name)

    return df.select(*[value(f).alias(f.name) for f in schema.fields])


class TableWriteError(RuntimeError):
    """Writing a catalog table failed; the previous table, if any, is untouched."""


def replace_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace ``table`` in a JDBC database with ``df``; errors propagate to the caller.

    The database's driver jar must be on the cluster's class path.
    """
    df.write.jdbc(url, table, mode="overwrite", properties=properties or {})


def replace_table(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Replace catalog table ``name`` with ``df`` and return the table as read back.

    The rows are written to a new version folder under the warehouse first.
    A table over that folder is then created under another name and takes the
    place of ``name`` by renaming, so a failure at any step raises and leaves
    the previous table behind. No other table is touched.
    Earlier version folders are left for the warehouse's retention policy.
    """
    spark = df.sparkSession
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    location = f"{warehouse.rstrip('/')}/{name}__versions/{uuid.uuid4().hex}"
    try:
        df.write.format(fmt).mode("errorifexists").save(location)
    except Exception as exc:
        raise TableWriteError(f"writing table {name} failed") from exc
    version = uuid.uuid4().hex
    quoted, new, old = (".".join(f"`{p}`" for p in f"{name}{end}".split(".")) for end in ("", f"__new_{version}", f"__old_{version}"))
    replaces = spark.catalog.tableExists(name)
    try:
        spark.sql(f"CREATE TABLE {new} USING {fmt} LOCATION '{location}'")
        if replaces:
            spark.sql(f"ALTER TABLE {quoted} RENAME TO {old}")
        try:
            spark.sql(f"ALTER TABLE {new} RENAME TO {quoted}")
        except Exception:
            if replaces:
                spark.sql(f"ALTER TABLE {old} RENAME TO {quoted}")
            raise
    except Exception as exc:
        raise TableWriteError(f"replacing table {name} failed; rows are kept at {location}") from exc
    if replaces:
        spark.sql(f"DROP TABLE {old}")
    return spark.table(quoted)

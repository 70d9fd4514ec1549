"""Reading named tables and building small typed relations."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root`` (``<root>/<name>.parquet``).

    With ``root`` empty the name is looked up in the session catalog instead. Filters
    and projections applied to the result reach the Parquet scan.
    """
    if not root:
        return spark.read.table(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def source_name(origin: Column) -> Column:
    """A folder name for the origin of a source, such as a server; any text can be read back from it."""
    return F.concat(F.lit("x"), F.hex(F.encode(origin, "UTF-8")))


def read_sources(spark: SparkSession, path: str, schema: T.StructType, tags: Sequence[str],
                 only: Collection[str] | None = None) -> DataFrame:
    """One scan over many sources, each row tagged with where it came from.

    A source lies in a folder ``<tag>=<source_name>`` for each of ``tags``, without the tag
    columns. A source that lacks a column of ``schema`` has NULL there. ``only`` picks origins
    by the first tag; folders of others are not read.
    """
    declared = T.StructType([*schema.fields, *[T.StructField(tag, T.StringType()) for tag in tags]])
    rows = spark.read.schema(declared).parquet(path)
    if only is not None:
        rows = rows.where(F.col(tags[0]).isin([f"x{name.encode().hex().upper()}" for name in only]))
    return rows.withColumns({tag: F.decode(F.unhex(F.substring(tag, 2, 1 << 30)), "UTF-8") for tag in tags})


def values_table(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType | str) -> DataFrame:
    """An inline constant relation with a declared schema."""
    return spark.createDataFrame(list(rows), schema)


def _declared(src: str, field: T.StructField) -> F.Column:
    """One column cast to its declared type; a text longer than a CHAR/VARCHAR bound fails."""
    col = F.col(f"`{src}`")
    if isinstance(field.dataType, (T.VarcharType, T.CharType)):
        bound = field.dataType.length
        text = col.cast("string")
        message = F.lit(f"value of {field.name} is longer than {bound} characters")
        return F.when(F.length(text) > bound, F.raise_error(message)).otherwise(text).alias(field.name)
    return col.cast(field.dataType).alias(field.name)


def impose_schema(df: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Rename and cast columns by position to a declared schema.

    ``schema`` is a ``StructType`` or DDL text such as ``"name VARCHAR(20), qty INT"``.
    The number of columns must match; a value that does not fit its declared type
    (a number out of range, a text over its length bound) is an error, as a declared
    result set would be. Spark keeps CHAR/VARCHAR values as strings.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"result has {len(df.columns)} columns, declared {len(schema.fields)}")
    return df.select(*[_declared(src, f) for src, f in zip(df.columns, schema.fields)])


def read_remote_typed(spark: SparkSession, url: str, query: str, schema: T.StructType | str,
                      properties: Mapping[str, str] | None = None) -> DataFrame:
    """Run ``query`` on a JDBC source and impose the declared names and types by position.

    Spark wraps the query in a sub-select, so it must be a selectable statement. For a
    parallel read of a large table pass ``dbtable`` with ``partitionColumn``,
    ``lowerBound``, ``upperBound`` and ``numPartitions`` in ``properties`` instead.
    """
    reader = spark.read.format("jdbc").option("url", url)
    opts = dict(properties or {})
    if "dbtable" not in opts:
        reader = reader.option("query", query)
    for k, v in opts.items():
        reader = reader.option(k, v)
    return impose_schema(reader.load(), schema)


def query_typed(spark: SparkSession, query: str, schema: T.StructType | str,
                **tables: DataFrame) -> DataFrame:
    """Run ``query`` over the given tables and impose the declared names and types by position.

    The tables stand for a database reached through the session (for example one
    mounted as a catalog); the query names each as ``{name}``. The query's own
    column names do not matter, only their number and order.
    """
    return impose_schema(spark.sql(query, **tables), schema)


def check_schema(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Return ``df`` when its columns match the declared names and types exactly, else raise."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got != want:
        raise TypeError(f"table argument has schema {got}, declared {want}")
    return df

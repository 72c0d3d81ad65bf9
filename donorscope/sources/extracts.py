"""Scanning the six CRM extracts and writing report tables.

Extracts arrive either as typed Parquet tables named after the canonical
table (``account.parquet``) or as the CRM's headed CSV exports
(``account.csv``, with any prefix). CSV is read without schema inference: every field is
text, CRM field names are renamed to canonical names and each canonical
column is cast to its fixed type, so one bad value becomes null instead of
changing a column's type.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from donorscope.sources.schemas import EXTRACT_FILES, SCHEMAS, SOURCE_ALIASES, TABLES

# Text that stands for a missing value in the exports, besides blank text.
NULL_TOKENS = ("NA", "N/A", "NaN", "nan", "null")
BLANK_PATTERN = r"^\s*$"


def is_null_token(col: Column) -> Column:
    """True where a text cell is blank or one of the missing-value tokens."""
    return col.rlike(BLANK_PATTERN) | col.isin(*NULL_TOKENS)


def canonical_columns(df: DataFrame, table: str) -> DataFrame:
    """Rename CRM field names to canonical names, accepting either spelling."""
    present = set(df.columns)
    renames = {}
    for source, target in SOURCE_ALIASES[table].items():
        if source in present and target not in present and target not in renames.values():
            renames[source] = target
    return df.withColumnsRenamed(renames) if renames else df


def _parse_timestamp(col: Column) -> Column:
    text = F.trim(col)
    return F.coalesce(
        text.try_cast(T.TimestampNTZType()),
        F.try_to_date(text, "M/d/yyyy").cast(T.TimestampNTZType()),
    )


def _typed(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, T.TimestampNTZType):
        return _parse_timestamp(col)
    return F.trim(col).try_cast(dtype)


def type_columns(df: DataFrame, table: str) -> DataFrame:
    """Cast canonical text columns to the table's fixed types; extra columns pass through."""
    schema = SCHEMAS[table]
    casts = {}
    for field in schema.fields:
        if field.name in df.columns and df.schema[field.name].dataType != field.dataType:
            source_type = df.schema[field.name].dataType
            col = F.col(field.name)
            if isinstance(source_type, T.StringType):
                casts[field.name] = _typed(col, field.dataType)
            else:
                casts[field.name] = col.try_cast(field.dataType)
    return df.withColumns(casts) if casts else df


def read_csv_extract(spark: SparkSession, path: str, table: str, missing_as_null: bool = True) -> DataFrame:
    """Scan one headed CRM CSV export with canonical names and fixed types.

    Quoted values may hold line breaks. Missing-value tokens become null unless ``missing_as_null`` is off;
    unquoted empty cells are null either way.
    """
    raw = (spark.read.option("header", True).option("escape", '"')
           .option("inferSchema", False).option("multiLine", True).csv(path))
    named = canonical_columns(raw, table)
    return type_columns(null_tokens_to_null(named) if missing_as_null else named, table)


def _parquet_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame | None:
    """``<table>.parquet``, or None if there is none; any other problem is raised."""
    try:
        return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a table from ``data_dir``: ``<table>.parquet`` or, if there is none, its CSV export.

    Either way canonical columns end up with the table's fixed types; a column
    already of that type is left untouched, so typed Parquet reads unchanged.
    """
    typed = _parquet_table(spark, data_dir, table)
    if typed is not None:
        return type_columns(canonical_columns(typed, table), table)
    return read_csv_extract(spark, f"{data_dir.rstrip('/')}/{EXTRACT_FILES[table]}", table)


class Tables:
    """Lazily loaded extracts of one data folder, each read at most once per instance."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def get(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = read_table(self.spark, self.data_dir, table)
        return self._frames[table]

    def try_get(self, table: str) -> DataFrame | None:
        """The table, or None when it cannot be found or read."""
        try:
            return self.get(table)
        except AnalysisException:
            return None

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.get(name)
        raise AttributeError(name)


def null_tokens_to_null(df: DataFrame) -> DataFrame:
    """Turn blank text and missing-value tokens into SQL nulls in every text column."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(~is_null_token(F.col(c)), F.col(c)) for c in text_cols})


def load_counts(df: DataFrame, table: str, empty_is_null: bool = False) -> DataFrame:
    """One row: the table's row count, column count and number of null tokens replaced.

    With ``empty_is_null`` nulls count too: in CSV they stand for empty cells.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    tokens = [F.count_if(F.coalesce(is_null_token(F.col(c)), F.lit(empty_is_null))) for c in text_cols]
    token_total = reduce(lambda a, b: a + b, tokens) if tokens else F.lit(0).cast("long")
    return df.agg(
        F.lit(table).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        token_total.cast("long").alias("null_tokens"),
    )


def extract_load(spark: SparkSession, data_dir: str, out_dir: str,
                 tables: tuple[str, ...] = TABLES) -> DataFrame:
    """Load each extract with fixed types, write it as a typed Parquet table, return load counts.

    Every row is kept (repeats included); tokens such as ``NA`` and blank
    text become nulls; extra columns are kept. Output folders are overwritten,
    so a rerun after a stop leaves the same tables.
    """
    counts = []
    for table in tables:
        typed = _parquet_table(spark, data_dir, table)
        df = (type_columns(canonical_columns(typed, table), table) if typed is not None else
              read_csv_extract(spark, f"{data_dir.rstrip('/')}/{EXTRACT_FILES[table]}", table, missing_as_null=False))
        null_tokens_to_null(df).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{table}")
        counts.append(load_counts(df, table, empty_is_null=typed is None))
    return reduce(DataFrame.unionByName, counts)


def write_table(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a report table, replacing any earlier output at ``path``."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    else:
        writer.format(fmt).save(path)


def read_personas(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read a written classified-donor table back as ``(account_id, persona)``."""
    reader = spark.read.option("header", True).option("escape", '"') if fmt == "csv" else spark.read
    return reader.format(fmt).load(path).select(
        F.col("account_id").cast("string"), F.col("persona").cast("string"))

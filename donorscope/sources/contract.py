"""Input contract check: every required column of an analysis, present or not.

The check reads only table schemas, never rows, and reports every missing
table and column instead of stopping at the first problem.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from donorscope.operators.literals import literal_frame
from donorscope.sources.schemas import ANALYSES, REQUIRED_COLUMNS

CHECK_SCHEMA = T.StructType([
    T.StructField("analysis", T.StringType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
])


def contract_rows(tables: dict[str, DataFrame | None],
                  analyses: tuple[str, ...] = ANALYSES) -> list[tuple[str, str, str, str]]:
    """(analysis, table, column, status) for each required column; status is
    'present', 'missing' or 'table missing'."""
    rows = []
    for analysis in analyses:
        for table, columns in REQUIRED_COLUMNS[analysis].items():
            df = tables.get(table)
            present = None if df is None else set(df.columns)
            for column in columns:
                if present is None:
                    status = "table missing"
                elif column in present:
                    status = "present"
                else:
                    status = "missing"
                rows.append((analysis, table, column, status))
    return rows


def missing_columns(tables: dict[str, DataFrame | None], analysis: str) -> list[str]:
    """Sorted 'table.column' names an analysis needs but its inputs lack."""
    return sorted(f"{t}.{c}" for a, t, c, s in contract_rows(tables, (analysis,)) if s != "present")


def check_contract(spark: SparkSession, tables: dict[str, DataFrame | None],
                   analyses: tuple[str, ...] = ANALYSES) -> DataFrame:
    """The contract check as a DataFrame with columns analysis, table_name, column_name, status."""
    return literal_frame(spark, contract_rows(tables, analyses), CHECK_SCHEMA)

"""Current-gift table: one latest version per opportunity, kept by merging extracts.

Gift extracts repeat rows and re-send gifts as later versions (a pledge that
closes, an amount that changes). Merging keeps, per opportunity id, the row
with the greatest ``last_modified``; because that choice is a max, loading
the same rows again, in any order or split into batches, gives the same table.

The table is a folder of immutable versions ``version=<n>`` plus a small
``manifest`` table naming the committed ones. A merge writes version n + 1
and commits it by appending to the manifest, so a stop mid-write leaves the
current version untouched and a rerun simply writes the next version again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscope.operators.literals import literal_frame
from donorscope.sources.schemas import SCHEMAS

GIFT_COLUMNS = tuple(f.name for f in SCHEMAS["opportunity"].fields)


def latest_versions(gifts: DataFrame) -> DataFrame:
    """One row per non-null opportunity id: the row with the greatest ``last_modified``.

    ``max_by`` is a combinable aggregate, so a repeatedly updated gift is
    reduced on the map side before the shuffle.
    """
    row = F.struct(*[F.col(c) for c in GIFT_COLUMNS])
    return (gifts.where(F.col("opportunity_id").isNotNull())
            .groupBy("opportunity_id").agg(F.max_by(row, F.col("last_modified")).alias("_row"))
            .select(*[F.col(f"_row.{c}").alias(c) for c in GIFT_COLUMNS]))


def _manifest(spark: SparkSession, table_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{table_path.rstrip('/')}/manifest")
    except AnalysisException:
        return None


def current_version(spark: SparkSession, table_path: str) -> int | None:
    """The newest committed version number, or None for a table not yet created."""
    manifest = _manifest(spark, table_path)
    if manifest is None:
        return None
    return manifest.agg(F.max("version")).first()[0]


def read_current(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The current-gift table, or None before the first merge."""
    version = current_version(spark, table_path)
    if version is None:
        return None
    return spark.read.parquet(f"{table_path.rstrip('/')}/version={version}")


def merge_gift_versions(spark: SparkSession, table_path: str, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into the current-gift table at ``table_path``; returns the new current table."""
    base = table_path.rstrip("/")
    version = current_version(spark, base)
    current = read_current(spark, base)
    incoming = updates.select(*GIFT_COLUMNS)
    combined = incoming if current is None else current.select(*GIFT_COLUMNS).unionByName(incoming)
    next_version = 1 if version is None else version + 1
    latest_versions(combined).write.mode("overwrite").parquet(f"{base}/version={next_version}")
    literal_frame(spark, [(next_version,)], "version int").write.mode("append").parquet(f"{base}/manifest")
    return spark.read.parquet(f"{base}/version={next_version}")

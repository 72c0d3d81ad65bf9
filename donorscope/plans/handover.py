"""What leaves the analyses: persona changes for the CRM, and copies of the extracts without personal data."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorscope.operators.literals import literal_frame
from donorscope.sources.extracts import Tables

# Per table: each id column with the table whose id it holds, and the columns that tell who somebody is.
IDS = {
    "account": {"account_id": "account"},
    "opportunity": {"opportunity_id": "opportunity", "account_id": "account"},
    "address": {"address_id": "address", "account_id": "account"},
    "contact": {"contact_id": "contact", "account_id": "account"},
    "campaign": {},
    "tracking": {"contact_id": "contact"},
}
PERSONAL = {"account": ["account_number"], "address": ["street", "postal_code"], "contact": ["email"], "tracking": ["email_address", "ip_address"]}
HASH_BLOCK = 64


def persona_changes(donors: DataFrame, previous: DataFrame, account: DataFrame) -> DataFrame:
    """Known accounts whose persona or total giving differ between ``previous`` and ``donors``, as new, changed or removed.

    Both have account_id, persona and amount_total; donors without a known account are left out.
    """
    before = previous.select("account_id", F.col("persona").alias("previous_persona"), F.col("amount_total").alias("previous_total"))
    both = donors.select("account_id", "persona", "amount_total").join(before, "account_id", "full_outer")
    same = F.col("persona").eqNullSafe(F.col("previous_persona")) & F.col("amount_total").eqNullSafe(F.col("previous_total"))
    change = F.when(F.col("previous_persona").isNull(), "new").when(F.col("persona").isNull(), "removed").otherwise("changed")
    return (both.where(~same).join(account.select("account_id"), "account_id", "left_semi")
            .select("account_id", change.alias("change"), "persona", "amount_total", "previous_persona"))


def write_back(donors: DataFrame, account: DataFrame, folder: str, previous_folder: str | None = None) -> DataFrame:
    """Write one run's ``changes``, ``unknown_accounts`` and ``personas`` to a new ``folder`` and return the changes.

    ``previous_folder`` is the last finished run's; the first run sends every donor. Nothing of an earlier run is altered, so
    a run that broke off is repeated with another new folder. ``personas`` is written last.
    """
    spark = donors.sparkSession
    labelled = donors.select("account_id", "persona", "amount_total")
    previous = spark.read.schema(labelled.schema).parquet(f"{previous_folder}/personas") if previous_folder else labelled.where("false")
    changes = persona_changes(labelled, previous, account)
    changes.write.parquet(f"{folder}/changes")
    labelled.join(account.select("account_id"), "account_id", "left_anti").write.parquet(f"{folder}/unknown_accounts")
    labelled.write.parquet(f"{folder}/personas")
    return spark.read.schema(changes.schema).parquet(f"{folder}/changes")


def pseudonym(value: Column, secret: bytes) -> Column:
    """The keyed hash (HMAC-SHA256) of a text as hex digits; null stays null.

    The secret is part of the query plan, so keep plans and event logs from those who get the copies.
    """
    key = (secret if len(secret) <= HASH_BLOCK else hashlib.sha256(secret).digest()).ljust(HASH_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ mask for b in key)) for mask in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def write_shareable(tables: Tables, folder: str, secret: bytes) -> None:
    """Write a copy of each extract to ``folder``: ids as pseudonyms, personal columns null, all else as it is."""
    for table, ids in IDS.items():
        rows = tables.get(table)
        hidden = {c: F.lit(None).cast(rows.schema[c].dataType) for c in PERSONAL.get(table, []) if c in rows.columns}
        rows.withColumns({c: pseudonym(F.col(c), secret) for c in ids} | hidden).write.parquet(f"{folder}/{table}.parquet")


def _id_counts(tables: Tables) -> DataFrame:
    """How often each id occurs in each id column: table_name, column_name, names (the table it belongs to), value, n."""
    columns = [tables.get(table).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(named).alias("names"),
                                        F.col(column).alias("value"))
               for table, ids in IDS.items() for column, named in ids.items()]
    return (reduce(DataFrame.unionByName, columns).where("value IS NOT NULL")
            .groupBy("table_name", "column_name", "names", "value").agg(F.count("*").alias("n")))


def id_figures(copies: Tables, originals: Tables) -> DataFrame:
    """Per id column of the copies: filled rows, distinct ids, rows whose id the named table has, and rows that still hold an
    id of the ``originals``."""
    counts = _id_counts(copies)
    known = counts.where(F.col("table_name") == F.col("names")).where(F.col("column_name") == F.concat("names", F.lit("_id"))).select(
        "names", "value", F.lit(True).alias("known"))
    left = _id_counts(originals).select("value", F.lit(True).alias("original")).distinct()
    figures = (counts.join(known, ["names", "value"], "left").join(left, "value", "left").groupBy("table_name", "column_name")
               .agg(F.sum("n").alias("filled_rows"), F.count("*").alias("distinct_ids"), F.sum(F.when(F.col("known"), F.col("n"))).alias("matched_rows"),
                    F.sum(F.when(F.col("original"), F.col("n"))).alias("originals_left")))
    every = literal_frame(copies.spark, [(t, c) for t, ids in IDS.items() for c in ids], "table_name string, column_name string")
    return every.join(figures, ["table_name", "column_name"], "left").fillna(0)

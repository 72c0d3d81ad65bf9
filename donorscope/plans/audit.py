"""Data-quality table: rows kept and lost at each stage, and values that failed to parse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorscope.functions.cleaning import is_closed, parse_amount, whole_year
from donorscope.plans.campaigns import engagement
from donorscope.plans.churches import closed_gifts_with_accounts

AUDIT_SCHEMA = "analysis string, stage string, metric string, value bigint"


def _metrics(df: DataFrame, analysis: str, stage: str, metrics: dict[str, F.Column]) -> DataFrame:
    row = df.agg(*[m.cast("long").alias(name) for name, m in metrics.items()])
    stacked = F.explode(F.array(*[F.struct(F.lit(name).alias("metric"), F.col(name).alias("value"))
                                  for name in metrics]))
    return row.select(F.lit(analysis).alias("analysis"), F.lit(stage).alias("stage"),
                      stacked.alias("_m")).select("analysis", "stage", "_m.metric", "_m.value")


def load_audit(account: DataFrame, opportunity: DataFrame, tracking: DataFrame,
               campaign: DataFrame, contact: DataFrame) -> DataFrame:
    """Rows before and after each join stage of the church and campaign analyses.

    Each stage is one aggregation pass; the unparsed counts are text values
    that were present but could not be read (amounts, first-gift years).
    """
    one = F.lit(1)
    amount_text = F.col("amount").isNotNull() & (F.trim(F.col("amount")) != "")
    stages = [
        _metrics(account, "church", "accounts", {
            "rows": F.count(one),
            "valid_first_gift_year": F.count(whole_year(F.col("first_gift_year"))),
            "unparsed_first_gift_year": F.count_if(F.col("first_gift_year").isNotNull()
                                                   & whole_year(F.col("first_gift_year")).isNull()),
        }),
        _metrics(opportunity, "church", "gifts", {
            "rows": F.count(one),
            "closed": F.count_if(is_closed(F.col("probability"))),
            "closed_dated": F.count_if(is_closed(F.col("probability")) & F.col("close_date").isNotNull()),
            "unparsed_amount": F.count_if(amount_text & parse_amount(F.col("amount")).isNull()),
            "null_account_id": F.count_if(F.col("account_id").isNull()),
        }),
        _metrics(closed_gifts_with_accounts(opportunity, account), "church", "closed_gifts_with_accounts", {
            "rows": F.count(one),
            "distinct_years": F.count_distinct("year"),
            "null_amount": F.count_if(F.col("amount").isNull()),
        }),
        _metrics(tracking, "campaign", "tracking", {
            "rows": F.count(one),
            "null_campaign_id": F.count_if(F.col("campaign_id").isNull()),
            "null_contact_id": F.count_if(F.col("contact_id").isNull()),
        }),
        _metrics(engagement(tracking, campaign, contact), "campaign", "engagement", {
            "rows": F.count(one),
            "matched_campaign": F.count("campaign_name_campaign"),
            "matched_contact": F.count_if(F.col("contact_found")),
            "dated_events": F.count("last_gift_date"),
        }),
    ]
    return reduce(DataFrame.unionByName, stages)

"""Donor personas: how much, how often and how recently each account gives.

Gifts are summarised per account in one aggregation (min, max, mean and
total amount, first and latest year, month seasonality, positive gift
count and report-year comparisons). Accounts with positive total giving
are value donors; they are ranked, summarised by fourteen quantiles and
labelled with one of six personas from two giving thresholds (the 0.33 and
0.67 quantiles) and the median dormancy.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from donorscope.functions.cleaning import parse_amount
from donorscope.functions.formatting import grouped_integer, shortened_id
from donorscope.operators.bins import fixed_bin_counts
from donorscope.operators.gaps import fill_period_gaps
from donorscope.operators.literals import literal_frame
from donorscope.operators.ranking import RankedValues, with_percentile_ranks
from donorscope.operators.topn import top_n_per_group
from donorscope.session import checkpoint_root

AS_OF_YEAR = 2024
YEARS_OF_FLAGS = 6
TOTAL = T.DecimalType(28, 2)

# Probabilities of the quantile summary table.
SUMMARY_QUANTILES = (0.01, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99, 1.0)
SUMMARY_MEASURES = ("amount_total", "non_zero_counts", "dormancy_years")
# Giving quantiles that split value donors into low, middle and high tiers.
LOW_TIER_QUANTILE = 0.33
HIGH_TIER_QUANTILE = 0.67
MEDIAN = 0.5

# Personas in display order: name, colour group, description.
PERSONAS = (
    ("Gary", "Gold", "High giving, recently active"),
    ("Ryan", "Green", "Middle giving, recently active"),
    ("Yara", "Light Blue", "Low giving, recently active"),
    ("Laura", "Purple", "High giving, dormant"),
    ("Peter", "Dark Blue", "Middle giving, dormant"),
    ("Beth", "Red", "Low giving, dormant"),
)
# Persona by (active, tier).
PERSONA_GRID = {
    (True, "high"): "Gary", (True, "middle"): "Ryan", (True, "low"): "Yara",
    (False, "high"): "Laura", (False, "middle"): "Peter", (False, "low"): "Beth",
}

# Histogram edges per donor measure; bins are [lo, hi), the last one closed.
HISTOGRAM_EDGES = {
    "amount_total": (0, 500, 1000, 5000, 10000, 100000),
    "non_zero_counts": (0, 5, 10, 50, 100),
    "dormancy_years": (0, 2, 4, 6, 8, 10, 20),
}

TOP_DONORS = 10


def _lookup(values: dict, key) -> F.Column:
    pairs = []
    for k, v in values.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.element_at(F.create_map(*pairs), key)


def account_close_months(account: DataFrame) -> DataFrame:
    """Every account with its last close date and that date's month number."""
    return account.select("account_id", "last_close_date",
                          F.month("last_close_date").cast("int").alias("last_close_month"))


def gift_close_periods(opportunity: DataFrame) -> DataFrame:
    """Gifts for the summary: every row, parsed amount, close date, its year and month."""
    return opportunity.select(
        F.col("account_id").cast("string").alias("account_id"),
        parse_amount(F.col("amount")).alias("amount"),
        F.col("close_date").cast(T.TimestampNTZType()).alias("close_date"),
        F.year("close_date").cast("int").alias("close_year"),
        F.month("close_date").cast("int").alias("close_month"),
    )


def _mean(total: F.Column, count: F.Column) -> F.Column:
    return F.try_divide(total.cast("double"), count)


def donor_summary(gifts: DataFrame, as_of_year: int = AS_OF_YEAR, report_year: int | None = None) -> DataFrame:
    """One row per account (null id one group): all 21 giving measures in a single aggregation.

    Every measure is a combinable aggregate, so Spark pre-aggregates on the map
    side and a busy account costs one row per input partition in the shuffle.
    """
    year = report_year if report_year is not None else as_of_year
    amount, close_year = F.col("amount"), F.col("close_year")
    this_year, prev_year = close_year == year, close_year == year - 1
    agg = gifts.groupBy("account_id").agg(
        F.min(amount).alias("amount_min"),
        F.max(amount).alias("amount_max"),
        F.sum(amount).alias("_sum"),
        F.count(amount).alias("_n"),
        F.min(close_year).alias("start_year"),
        F.max(close_year).alias("latest_year"),
        F.min("close_month").alias("first_month"),
        F.avg("close_month").alias("avg_month"),
        F.max("close_month").alias("latest_month"),
        F.sum(F.when(amount > 0, F.col("close_date").isNotNull().cast("long"))).alias("non_zero_counts"),
        F.count_if(this_year).alias("_ty_rows"),
        F.sum(F.when(this_year, amount)).alias("_ty_sum"),
        F.count(F.when(this_year, amount)).alias("_ty_n"),
        F.count_if(prev_year).alias("_py_rows"),
        F.sum(F.when(prev_year, amount)).alias("_py_sum"),
        F.count(F.when(prev_year, amount)).alias("_py_n"),
    )
    zero = F.lit(0).cast(TOTAL)
    out = agg.select(
        "account_id",
        F.col("amount_min").cast("decimal(18,2)").alias("amount_min"),
        F.col("amount_max").cast("decimal(18,2)").alias("amount_max"),
        _mean(F.col("_sum"), F.col("_n")).alias("amount_mean"),
        F.coalesce(F.col("_sum").cast(TOTAL), zero).alias("amount_total"),
        F.col("start_year").cast("int").alias("start_year"),
        F.col("latest_year").cast("int").alias("latest_year"),
        F.col("first_month").cast("int").alias("first_month"),
        F.col("avg_month").cast("double").alias("avg_month"),
        F.col("latest_month").cast("int").alias("latest_month"),
        F.col("non_zero_counts").cast("long").alias("non_zero_counts"),
        F.when(F.col("_ty_rows") > 0, F.col("_ty_rows")).cast("long").alias("this_year_non_zero_counts"),
        F.when(F.col("_ty_rows") > 0, F.coalesce(F.col("_ty_sum").cast(TOTAL), zero)).alias("this_year_amount_total"),
        _mean(F.col("_ty_sum"), F.col("_ty_n")).alias("this_year_amount_mean"),
        F.when(F.col("_py_rows") > 0, F.col("_py_rows")).cast("long").alias("prev_year_non_zero_counts"),
        F.when(F.col("_py_rows") > 0, F.coalesce(F.col("_py_sum").cast(TOTAL), zero)).alias("prev_year_amount_total"),
        _mean(F.col("_py_sum"), F.col("_py_n")).alias("prev_year_amount_mean"),
    )
    return with_tenure(out, as_of_year)


def with_tenure(summary: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Add account age, dormancy and giving per year of age (null for age 0)."""
    age = (F.lit(as_of_year) - F.col("start_year")).cast("int")
    return summary.withColumns({
        "account_age": age,
        "dormancy_years": (F.lit(as_of_year) - F.col("latest_year")).cast("int"),
        "average_total_donation": F.try_divide(F.col("amount_total").cast("double"), age),
        "average_time_between_donation": F.try_divide(F.col("non_zero_counts").cast("double"), age),
    })


AMOUNT_STATS = ("account_id", "amount_min", "amount_max", "amount_mean", "amount_total")
DATE_STATS = ("account_id", "start_year", "latest_year", "first_month", "avg_month", "latest_month")
GIFT_COUNTS = ("account_id", "non_zero_counts")
YEAR_COMPARISON = ("account_id", "this_year_non_zero_counts", "this_year_amount_total", "this_year_amount_mean",
                   "prev_year_non_zero_counts", "prev_year_amount_total", "prev_year_amount_mean")
TENURE = ("account_id", "account_age", "dormancy_years", "average_total_donation", "average_time_between_donation")


def value_donors(summary: DataFrame) -> DataFrame:
    """Account groups whose total giving is positive."""
    return summary.where(F.col("amount_total") > 0)


def potential_donors(summary: DataFrame) -> DataFrame:
    """Account groups with gift rows whose total giving is zero or negative."""
    return summary.where(F.col("amount_total") <= 0)


def yearly_giving_flags(gifts: DataFrame, as_of_year: int = AS_OF_YEAR, years: int = YEARS_OF_FLAGS) -> DataFrame:
    """Positive gifts per year for the last ``years`` years, a flag per year and the flags' sum.

    Only accounts with at least one positive gift in the window appear.
    """
    span = list(range(as_of_year - years + 1, as_of_year + 1))
    recent = gifts.where((F.col("amount") > 0) & F.col("close_year").between(span[0], span[-1]))
    counts = recent.groupBy("account_id").agg(*[
        F.count_if(F.col("close_year") == y).cast("long").alias(f"times_donated_{y}") for y in span])
    flags = {f"flag_donated_{y}": (F.col(f"times_donated_{y}") > 0).cast("int") for y in span}
    out = counts.withColumns(flags)
    total = F.lit(0)
    for y in span:
        total = total + F.col(f"flag_donated_{y}")
    return out.withColumn("last_5_non0_years", total.cast("int"))


def address_distribution(address: DataFrame) -> DataFrame:
    """Mailing addresses per (state, city), values compared exactly as stored."""
    return (address.where(F.col("state").isNotNull() & F.col("city").isNotNull())
            .groupBy("state", "city").agg(F.count(F.lit(1)).alias("address_count")))


def assign_personas(donors: DataFrame, q33: float | None, q67: float | None,
                    median_dormancy: float | None) -> DataFrame:
    """Label donors from the giving tier and dormancy; donors left unlabelled are dropped.

    Active means dormancy below the median. The low tier (<= q33) is tested
    first, so it wins when q33 equals q67.
    """
    def lit(v):
        return F.lit(v).cast("double")

    total = F.col("amount_total").cast("double")
    tier = (F.when(total <= lit(q33), F.lit("low"))
            .when(total >= lit(q67), F.lit("high"))
            .when(total.isNotNull() & lit(q33).isNotNull() & lit(q67).isNotNull(), F.lit("middle")))
    dormancy = F.col("dormancy_years").cast("double")
    active = F.when(dormancy < lit(median_dormancy), F.lit(True)).when(dormancy >= lit(median_dormancy), F.lit(False))
    persona = None
    for (is_active, level), name in PERSONA_GRID.items():
        cond = (active == F.lit(is_active)) & (tier == F.lit(level))
        persona = F.when(cond, F.lit(name)) if persona is None else persona.when(cond, F.lit(name))
    return donors.withColumn("persona", persona).where(F.col("persona").isNotNull())


def persona_profiles(donors: DataFrame) -> DataFrame:
    """Add the persona's colour ``group``, ``display_order`` and a description."""
    persona = F.col("persona")
    return donors.withColumns({
        "group": _lookup({p: g for p, g, _ in PERSONAS}, persona),
        "display_order": _lookup({p: i + 1 for i, (p, _, _) in enumerate(PERSONAS)}, persona).cast("int"),
        "description": _lookup({p: d for p, _, d in PERSONAS}, persona),
    })


def personas_present(donors: DataFrame) -> DataFrame:
    """The distinct personas among labelled donors with their display order."""
    return persona_profiles(donors.select("persona").distinct()).select("persona", "display_order")


def persona_stats(donors: DataFrame) -> DataFrame:
    """Per persona: total and mean giving, donors, total and mean gift count, mean dormancy (2 places)."""
    gifts = F.col("non_zero_counts")
    agg = donors.groupBy("persona").agg(
        F.sum("amount_total").alias("_total"),
        F.count(F.lit(1)).alias("accounts"),
        F.sum(gifts).alias("_gifts"),
        F.count(gifts).alias("_gift_n"),
        F.avg(F.col("dormancy_years").cast("double")).alias("_dormancy"),
    )
    return agg.select(
        "persona",
        F.bround(F.col("_total").cast("double"), 2).alias("amount_total_sum"),
        F.bround(_mean(F.col("_total"), F.col("accounts")), 2).alias("amount_total_mean"),
        F.col("accounts").cast("long").alias("accounts"),
        F.bround(F.coalesce(F.col("_gifts"), F.lit(0)).cast("double"), 2).alias("gifts_sum"),
        F.bround(_mean(F.col("_gifts"), F.col("_gift_n")), 2).alias("gifts_mean"),
        F.bround(F.col("_dormancy"), 2).alias("dormancy_mean"),
    )


def persona_gift_activity(donors: DataFrame) -> DataFrame:
    """Total positive gift count per persona, most active first (ties by persona)."""
    return (donors.groupBy("persona")
            .agg(F.coalesce(F.sum("non_zero_counts"), F.lit(0)).cast("long").alias("gifts"))
            .orderBy(F.desc("gifts"), F.asc("persona")))


def top_donors_per_persona(donors: DataFrame, n: int = TOP_DONORS) -> DataFrame:
    """The ``n`` largest donors by total giving in each persona, ties by account id."""
    order = [F.desc("amount_total"), F.asc_nulls_last("account_id")]
    return top_n_per_group(donors, ["persona"], order, n).select(
        "persona", "rank", "account_id", "amount_total", "non_zero_counts", "dormancy_years")


def top_donors_report(top: DataFrame) -> DataFrame:
    """Display table of the top donors: '#rank', shortened id, '$1,234', grouped counts, '3.0'."""
    with_order = persona_profiles(top)
    return with_order.select(
        "display_order", "persona", "rank",
        F.concat(F.lit("#"), F.col("rank").cast("string")).alias("rank_label"),
        shortened_id(F.col("account_id")).alias("account_label"),
        F.concat(F.lit("$"), grouped_integer(F.col("amount_total"))).alias("amount_label"),
        F.coalesce(grouped_integer(F.col("non_zero_counts")), F.lit("nan")).alias("gifts_label"),
        F.format_string("%.1f", F.col("dormancy_years").cast("double")).alias("dormancy_label"),
    )


def donor_histograms(donors: DataFrame) -> DataFrame:
    """Labelled donors per fixed bin of total giving, gift count and dormancy (15 rows)."""
    return fixed_bin_counts(donors, HISTOGRAM_EDGES, count_name="donors")


def accounts_with_personas(account: DataFrame, donors: DataFrame) -> DataFrame:
    """Every account with its close month plus donor measures and persona where it has one."""
    accounts = account.withColumn("last_close_month", F.month("last_close_date").cast("int"))
    labelled = persona_profiles(donors).drop("display_order", "description")
    keyed = labelled.where(F.col("account_id").isNotNull())
    return accounts.join(keyed, "account_id", "left")


def persona_by_state(donors: DataFrame, address: DataFrame) -> DataFrame:
    """Distinct labelled donors per (mailing state, persona)."""
    addresses = (address.where(F.col("account_id").isNotNull() & F.col("state").isNotNull())
                 .select("account_id", "state").distinct())
    pairs = donors.where(F.col("account_id").isNotNull()).select("account_id", "persona").join(addresses, "account_id")
    return pairs.groupBy("state", "persona").agg(F.count_distinct("account_id").alias("donors"))


def church_persona_mix(donors: DataFrame, flagged_accounts: DataFrame) -> DataFrame:
    """Labelled donors and their giving per (persona, is_church) for donors with an account row."""
    accounts = flagged_accounts.select("account_id", "is_church")
    joined = donors.where(F.col("account_id").isNotNull()).join(accounts, "account_id")
    return joined.groupBy("persona", "is_church").agg(
        F.count(F.lit(1)).alias("donors"),
        F.sum("amount_total").cast("decimal(38,2)").alias("amount_total"))


class PersonaAnalysis:
    """The persona analysis over one gift table, sharing intermediate results between outputs.

    ``as_of_year`` dates ages and dormancy; ``report_year`` (default: the same
    year) and the year before it are the comparison years. Neither reads the clock.
    """

    def __init__(self, opportunity: DataFrame | None, as_of_year: int = AS_OF_YEAR, report_year: int | None = None,
                 gifts: DataFrame | None = None):
        self.as_of_year = as_of_year
        self.report_year = report_year if report_year is not None else as_of_year
        self.gifts = gifts if gifts is not None else gift_close_periods(opportunity)

    @classmethod
    def from_gifts(cls, gifts: DataFrame, as_of_year: int = AS_OF_YEAR,
                   report_year: int | None = None) -> "PersonaAnalysis":
        """The analysis over already prepared gifts (``gift_close_periods`` rows)."""
        return cls(None, as_of_year, report_year, gifts)

    @cached_property
    def summary(self) -> DataFrame:
        return donor_summary(self.gifts, self.as_of_year, self.report_year)

    @cached_property
    def value(self) -> DataFrame:
        """Value donors, checkpointed: ranking, thresholds and labelling all read them.

        A checkpoint belongs to this analysis alone, unlike a cached table, which Spark would also hand to
        later analyses of the same path after its files were replaced.
        """
        checkpoint_root(self.gifts.sparkSession)
        return value_donors(self.summary).checkpoint()

    @cached_property
    def potential(self) -> DataFrame:
        return potential_donors(self.summary)

    @cached_property
    def ranks(self) -> RankedValues:
        return RankedValues(self.value, SUMMARY_MEASURES)

    def quantile_summary(self, probs: Sequence[float] = SUMMARY_QUANTILES) -> DataFrame:
        return self.ranks.quantile_table(probs)

    @cached_property
    def thresholds(self) -> tuple[float | None, float | None, float | None]:
        """(q33, q67, median dormancy); three scalars collected from a small aggregate."""
        wanted = self.ranks.quantiles((LOW_TIER_QUANTILE, HIGH_TIER_QUANTILE, MEDIAN),
                                      ("amount_total", "dormancy_years"))
        found = {(r["measure"], r["quantile"]): r["value"] for r in wanted.collect()}
        return (found.get(("amount_total", LOW_TIER_QUANTILE)), found.get(("amount_total", HIGH_TIER_QUANTILE)),
                found.get(("dormancy_years", MEDIAN)))

    def thresholds_frame(self) -> DataFrame:
        q33, q67, med = self.thresholds
        schema = "q33 double, q67 double, median_dormancy double"
        return literal_frame(self.gifts.sparkSession, [(q33, q67, med)], schema)

    @cached_property
    def donors(self) -> DataFrame:
        """Labelled value donors with their measures (no percentiles)."""
        q33, q67, med = self.thresholds
        return assign_personas(self.value.where(F.col("dormancy_years").isNotNull()), q33, q67, med)

    def percentile_ranks(self) -> DataFrame:
        return with_percentile_ranks(self.value, SUMMARY_MEASURES, self.ranks)

    def classified_donors(self) -> DataFrame:
        """Labelled donors with percentile ranks (taken over all value donors) and colour group."""
        q33, q67, med = self.thresholds
        ranked = self.percentile_ranks().where(F.col("dormancy_years").isNotNull())
        return persona_profiles(assign_personas(ranked, q33, q67, med)).drop("display_order", "description")


def donor_retention_by_year(gifts: DataFrame) -> DataFrame:
    """Donor retention per gift year: donors, first-time donors, donors retained from the year
    before, donors lapsed since the year before, and the retention rate.

    A donor is active in a year with at least one dated positive gift. Each
    account's active years are reduced to one row per year first, so the
    per-account window holds at most one row per calendar year however many
    gifts the account makes. Years run from the first to the last active
    year, gaps included.
    """
    active = (gifts.where((F.col("amount") > 0) & F.col("close_year").isNotNull() & F.col("account_id").isNotNull())
              .select("account_id", F.col("close_year").alias("year")).distinct())
    by_account = Window.partitionBy("account_id").orderBy("year")
    marked = active.withColumns({"_prev": F.lag("year").over(by_account), "_next": F.lead("year").over(by_account)})
    yearly = marked.groupBy("year").agg(
        F.count(F.lit(1)).alias("donors"),
        F.count_if(F.col("_prev").isNull()).alias("new_donors"),
        F.count_if(F.col("_prev") == F.col("year") - 1).alias("retained"))
    lapses = (marked.where(F.col("_next").isNull() | (F.col("_next") > F.col("year") + 1))
              .groupBy((F.col("year") + 1).alias("year")).agg(F.count(F.lit(1)).alias("lapsed")))
    combined = (yearly.join(lapses, "year", "full")
                .select("year", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                  for c in ("donors", "new_donors", "retained", "lapsed")]))
    filled = fill_period_gaps(combined, "year", ["donors", "new_donors", "retained", "lapsed"])
    # The calendar-bounded series (one row per year) is small enough for unpartitioned windows.
    with_prev = filled.withColumns({
        "_prev_donors": F.lag("donors").over(Window.orderBy("year")),
        "_last": F.max(F.when(F.col("donors") > 0, F.col("year"))).over(Window.partitionBy()),
    })
    return with_prev.where(F.col("year") <= F.col("_last")).select(
        "year", "donors", "new_donors", "retained", "lapsed",
        F.try_divide(F.col("retained").cast("double"),
                     F.when(F.col("_prev_donors") > 0, F.col("_prev_donors"))).alias("retention_rate"))


def persona_giving_by_year(gifts: DataFrame, donors: DataFrame) -> DataFrame:
    """Giving per persona and gift year: gift rows, distinct donors and total amount."""
    labelled = donors.where(F.col("account_id").isNotNull()).select("account_id", "persona")
    joined = gifts.where(F.col("close_year").isNotNull() & F.col("account_id").isNotNull()).join(labelled, "account_id")
    return joined.groupBy("persona", F.col("close_year").alias("year")).agg(
        F.count(F.lit(1)).alias("gifts"),
        F.count_distinct("account_id").alias("donors"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount_total"))


def gifts_as_of(gifts: DataFrame, year: int) -> DataFrame:
    """Gifts known at the end of ``year``: those closed in or before it, and undated ones."""
    return gifts.where(F.col("close_year").isNull() | (F.col("close_year") <= year))


def persona_transitions(gifts: DataFrame, year: int = AS_OF_YEAR) -> DataFrame:
    """How labelled donors move between personas from the end of ``year - 1`` to the end of ``year``.

    Each snapshot labels donors from the gifts known at its year end, measured at
    that year. One row per (persona_before, persona_after) pair present, null
    meaning the account was not a labelled donor in that snapshot.
    """
    def snapshot(y: int, name: str) -> DataFrame:
        analysis = PersonaAnalysis.from_gifts(gifts_as_of(gifts, y), y)
        return analysis.donors.where(F.col("account_id").isNotNull()).select(
            "account_id", F.col("persona").alias(name))
    pairs = snapshot(year - 1, "persona_before").join(snapshot(year, "persona_after"), "account_id", "full")
    return pairs.groupBy("persona_before", "persona_after").agg(F.count(F.lit(1)).alias("donors"))


LAPSED_AFTER_YEARS = 2


def lapsed_value_donors(donors: DataFrame, min_dormancy: int = LAPSED_AFTER_YEARS) -> DataFrame:
    """Labelled donors whose latest gift is ``min_dormancy`` or more years old: a re-engagement list
    with their persona, total giving, positive gift count and latest gift year."""
    return donors.where(F.col("dormancy_years") >= min_dormancy).select(
        "account_id", "persona", "amount_total", "non_zero_counts", "latest_year", "dormancy_years")

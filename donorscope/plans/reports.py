"""The three report jobs and the run that chains them.

Each job checks its inputs' columns before reading rows, writes its report
tables with overwrite (so a rerun after a stop replaces them whole) and
returns its headline table. ``run_report`` runs persona, campaign and church
in that order, isolates failures and returns one status row per analysis.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from donorscope.operators.literals import literal_frame
from donorscope.plans import campaigns as C
from donorscope.plans import churches as CH
from donorscope.plans import personas as P
from donorscope.session import checkpoint_root
from donorscope.sources.contract import missing_columns
from donorscope.sources.extracts import Tables, read_personas, write_table
from donorscope.sources.schemas import ANALYSES, REQUIRED_COLUMNS

log = logging.getLogger(__name__)

# Engagement columns the campaign report's outputs read.
REPORT_ENGAGEMENT_COLUMNS = ("campaign_id", "contact_id", "activity", "num_opens", "num_clicks", "gender",
                             "last_gift_date", "total_gifts", "account_id")

CLASSIFIED_COLUMNS = ("account_id", "amount_total", "non_zero_counts", "dormancy_years",
                      "amount_total_percentiles", "non_zero_counts_percentiles", "dormancy_years_percentiles",
                      "persona", "group")


class InputContractError(ValueError):
    """Raised when an analysis's inputs lack required columns; ``missing`` lists them."""

    def __init__(self, analysis: str, missing: list[str]):
        super().__init__(f"{analysis} analysis is missing required columns: {', '.join(missing)}")
        self.analysis = analysis
        self.missing = missing


PARALLEL_WRITES = 6


def write_tables(outputs: list[tuple[DataFrame, str]], fmt: str, parallelism: int = PARALLEL_WRITES) -> None:
    """Write independent report tables, submitting up to ``parallelism`` Spark jobs at once.

    Report tables are small and their jobs leave most cores idle, so running
    them side by side shortens the run; each write is still its own job and
    overwrites its folder whole.
    """
    if parallelism <= 1 or len(outputs) <= 1:
        for df, path in outputs:
            write_table(df, path, fmt)
        return
    with ThreadPoolExecutor(max_workers=min(parallelism, len(outputs))) as pool:
        _wait([pool.submit(write_table, df, path, fmt) for df, path in outputs])


def _wait(futures) -> None:
    for future in futures:
        future.result()


def _written(spark: SparkSession, path: str, fmt: str, computed: DataFrame) -> DataFrame:
    """The headline table as written (typed formats), so callers read it instead of recomputing it."""
    if fmt == "csv":
        return computed
    return spark.read.format(fmt).load(path)


def _inputs(tables: Tables, analysis: str) -> dict[str, DataFrame | None]:
    return {t: tables.try_get(t) for t in REQUIRED_COLUMNS[analysis]}


def _require(tables: Tables, analysis: str) -> None:
    missing = missing_columns(_inputs(tables, analysis), analysis)
    if missing:
        raise InputContractError(analysis, missing)


def persona_report(tables: Tables, out_dir: str, as_of_year: int = P.AS_OF_YEAR,
                   report_year: int | None = None, fmt: str = "parquet",
                   parallelism: int = PARALLEL_WRITES) -> DataFrame:
    """Persona job: writes the quantile summary, classified donors, potential donors,
    enriched accounts and address counts; returns the classified donors.

    Tables that do not depend on the persona thresholds are written while the
    thresholds are being computed.
    """
    _require(tables, "persona")
    analysis = P.PersonaAnalysis(tables.opportunity, as_of_year, report_year)
    summary = analysis.summary.persist(StorageLevel.MEMORY_AND_DISK)
    base = out_dir.rstrip("/")
    workers = max(1, parallelism)
    try:
        with ThreadPoolExecutor(max_workers=workers) as pool:
            early = [pool.submit(write_table, P.address_distribution(tables.address), f"{base}/address_counts", fmt),
                     pool.submit(write_table, analysis.potential, f"{base}/potential_donors", fmt)]
            if workers == 1:
                _wait(early)
            analysis.thresholds
            classified = analysis.classified_donors().select(*CLASSIFIED_COLUMNS)
            later = [pool.submit(write_table, df, path, fmt) for df, path in [
                (analysis.quantile_summary(), f"{base}/quantile_summary"),
                (classified, f"{base}/classified_donors"),
                (P.accounts_with_personas(tables.account, analysis.donors), f"{base}/enriched_accounts"),
            ]]
            _wait(early + later)
        result = _written(tables.spark, f"{base}/classified_donors", fmt, classified)
    finally:
        summary.unpersist()
    return result


def campaign_report(tables: Tables, out_dir: str,
                    personas: DataFrame | Callable[[], DataFrame] | None = None,
                    fmt: str = "parquet", persona_key: str | None = None,
                    parallelism: int = PARALLEL_WRITES) -> DataFrame:
    """Campaign job: writes the leaderboard, gender engagement, top campaigns per activity
    and per category, the seven-day leaderboard and, when personas are given, opens by
    persona; returns the five highest-performing campaigns with their seven-day gift totals.

    ``personas`` is a labelled-donor table, or a function producing one (it is
    then called alongside the other writes, since labelling donors runs jobs of
    its own); if that fails, only opens by persona is skipped. Donors are linked by
    ``persona_key``: by default the contacts' household account, or the contact id
    where the contacts carry no account.

    The engagement table — the join of the largest input, the activity events,
    with campaigns and contacts — feeds every output, so it is computed once:
    pruned to the columns the outputs use and checkpointed to the shared
    checkpoint folder, which also cuts its lineage. The outputs then read it
    without repeating the join's shuffles.
    """
    _require(tables, "campaign")
    persona_key = persona_key or ("account_id" if "account_id" in tables.contact.columns else "contact_id")
    if personas is None:
        log.warning("personas unavailable: opens by persona skipped")
    base = out_dir.rstrip("/")
    workers = max(1, min(parallelism, 7))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        # Labelling donors runs jobs of its own; start it before the engagement checkpoint.
        labelled = pool.submit(personas) if callable(personas) and workers > 1 else None
        checkpoint_root(tables.spark)
        eng = (C.engagement(tables.tracking, tables.campaign, tables.contact)
               .select(*REPORT_ENGAGEMENT_COLUMNS).checkpoint(eager=True))
        top = C.top_campaigns_gifts_7d(eng, tables.campaign)
        outputs = [
            (C.leaderboard_report(C.campaign_leaderboard(tables.campaign)), f"{base}/campaign_leaderboard"),
            (C.gender_engagement(eng), f"{base}/gender_engagement"),
            (C.top_campaigns_per_activity(eng), f"{base}/top_campaigns_per_activity"),
            (C.top_campaigns_per_category(eng), f"{base}/top_campaigns_per_category"),
            (top, f"{base}/top_campaigns_gifts_7d"),
        ]

        def opens_by_persona() -> None:
            try:
                if labelled is not None:
                    donors = labelled.result()
                else:
                    donors = personas() if callable(personas) else personas
            except Exception as exc:
                log.warning("personas unavailable: opens by persona skipped (%s)", exc)
                return
            write_table(C.opens_by_persona(C.engagement_with_personas(eng, donors, persona_key)),
                        f"{base}/opens_by_persona", fmt)

        if workers == 1:
            for df, path in outputs:
                write_table(df, path, fmt)
            if personas is not None:
                opens_by_persona()
        else:
            futures = [pool.submit(write_table, df, path, fmt) for df, path in outputs]
            if personas is not None:
                futures.append(pool.submit(opens_by_persona))
            _wait(futures)
    return _written(tables.spark, f"{base}/top_campaigns_gifts_7d", fmt, top)


def church_report(tables: Tables, out_dir: str, as_of_year: int = CH.AS_OF_YEAR,
                  fmt: str = "parquet", parallelism: int = PARALLEL_WRITES) -> DataFrame:
    """Church job: writes donors gained per year, closed giving by year and by recent month;
    returns closed giving by year."""
    _require(tables, "church")
    closed = CH.closed_gifts_with_accounts(tables.opportunity, tables.account)
    # Both giving series come from one calendar-bounded (year, month) table, computed once.
    monthly = CH.monthly_closed_giving(closed).persist(StorageLevel.MEMORY_AND_DISK)
    base = out_dir.rstrip("/")
    try:
        monthly.count()
        by_year = CH.closed_giving_by_year(closed, monthly)
        write_tables([
            (CH.donors_gained_per_year(tables.account), f"{base}/donors_gained_per_year"),
            (by_year, f"{base}/closed_giving_by_year"),
            (CH.closed_giving_by_month(closed, as_of_year, monthly=monthly), f"{base}/closed_giving_by_month"),
        ], fmt, parallelism)
        return _written(tables.spark, f"{base}/closed_giving_by_year", fmt, by_year)
    finally:
        monthly.unpersist()


STATUS_SCHEMA = T.StructType([
    T.StructField("analysis", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("missing", T.ArrayType(T.StringType(), False), False),
])


def run_report(spark: SparkSession, data_dir: str, out_dir: str, as_of_year: int = P.AS_OF_YEAR,
               report_year: int | None = None, fmt: str = "parquet",
               parallelism: int = PARALLEL_WRITES) -> DataFrame:
    """Run persona, campaign and church; one status row per analysis.

    They run in this order; the campaign job's opens-by-persona table reads the
    classified donors the persona job wrote. Status is 'ok', 'skipped' (its column check failed, nothing
    written) or 'failed' (it raised); a failure never stops the other analyses.
    """
    tables = Tables(spark, data_dir)
    base = out_dir.rstrip("/")
    missing = {a: missing_columns(_inputs(tables, a), a) for a in ANALYSES}

    def attempt(analysis: str, job) -> tuple[str, str, list[str]]:
        if missing[analysis]:
            return analysis, "skipped", missing[analysis]
        try:
            job()
            return analysis, "ok", []
        except Exception as exc:
            log.error("%s analysis failed: %s", analysis, exc)
            return analysis, "failed", []

    persona = attempt("persona", lambda: persona_report(tables, f"{base}/persona", as_of_year, report_year,
                                                        fmt, parallelism))
    personas = read_personas(spark, f"{base}/persona/classified_donors", fmt) if persona[1] == "ok" else None
    campaign = attempt("campaign", lambda: campaign_report(tables, f"{base}/campaign", personas, fmt,
                                                           parallelism=parallelism))
    church = attempt("church", lambda: church_report(tables, f"{base}/church", as_of_year, fmt, parallelism))
    return literal_frame(spark, [persona, campaign, church], STATUS_SCHEMA)


# Each analysis' headline table and its money column.
HEADLINES = {"persona": ("persona/classified_donors", "amount_total"),
             "campaign": ("campaign/top_campaigns_gifts_7d", "gifts_7d_total"),
             "church": ("church/closed_giving_by_year", "total")}


def run_with_totals(spark: SparkSession, data_dir: str, out_dir: str, **options) -> DataFrame:
    """``run_report`` with the row count and summed money of each headline table: null where it didn't complete."""
    status = run_report(spark, data_dir, out_dir, **options)
    rows = []
    for r in status.collect():
        path, money = HEADLINES[r["analysis"]]
        totals = (spark.read.parquet(f"{out_dir.rstrip('/')}/{path}").agg(F.count(F.lit(1)), F.sum(money)).first()
                  if r["status"] == "ok" else (None, None))
        rows.append((r["analysis"], r["status"], totals[0], None if totals[0] is None else str(totals[1] or 0)))
    return literal_frame(spark, rows, "analysis string, status string, result_rows long, result_total string").withColumn(
        "result_total", F.col("result_total").cast("decimal(38,2)"))

"""Judging page URLs by host rules and, where none fits, by two character language models.

URLs that a rule accepts or rejects teach one variable-order Markov model each. A character's
probability after a context mixes the context's own counts with the probability after the next
shorter context, and the longest context seen decides. The log-likelihood difference per
character is compared with a cut that is calibrated on rule-judged URLs kept out of the counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscope.llm.tables import lower_ascii, table, written

RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block"))
ORDER = 5
SMOOTHING = 2.0
ALPHABET = 256
SCALE = 1_000_000  # log ratios are summed as whole millionths, so the sum's order doesn't matter
MAX_BROADCAST_GRAMS = 1_000_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host after the first ``://``, and the path up to a query or fragment; else both empty."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule whose host is ``host`` or a parent domain and whose path starts ``path``."""
    found = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found)


def _grams(text: Column) -> Column:
    """All substrings of 1 to ORDER characters; digits count as one character."""
    ends = F.sequence(F.lit(1), F.length(text))
    by_order = [F.transform(F.filter(ends, lambda e, k=k: e >= k), lambda e, k=k: F.substring(text, e - k + 1, F.lit(k)))
                for k in range(1, ORDER + 1)]
    return F.when(F.length(text) > 0, F.concat(*by_order))


def language_models(labelled: DataFrame) -> DataFrame:
    """From (text, accepted): gram, and by how much its last character's log ratio of accepted to rejected
    probability changes against the gram without its first character.

    Every suffix of a gram that was seen was seen too, so the changes of all grams of a text add up to the
    log ratio under the longest context seen at each place.
    """
    counts = (labelled.select("accepted", F.explode(_grams(F.col("text"))).alias("gram")).groupBy("gram")
              .agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")))
    counts = written(counts, "url-grams")
    lower, levels = None, []
    for k in range(1, ORDER + 1):
        grams = counts.where(F.length("gram") == k).withColumn("context", F.substring("gram", 1, k - 1))
        totals = grams.groupBy("context").agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
        grams = grams.join(totals, "context")
        if lower is None:
            first = F.lit(1 / ALPHABET)
            grams = grams.withColumns({"low_yes": first, "low_no": first})
        else:
            grams = grams.withColumn("suffix", F.substring("gram", 2, k)).join(
                lower.select(F.col("gram").alias("suffix"), F.col("p_yes").alias("low_yes"), F.col("p_no").alias("low_no")),
                "suffix")
        smoothed = {f"p_{c}": (F.col(c) + SMOOTHING * F.col(f"low_{c}")) / (F.col(f"all_{c}") + SMOOTHING)
                    for c in ("yes", "no")}
        change = F.log(F.col("p_yes") / F.col("p_no")) - F.log(F.col("low_yes") / F.col("low_no"))
        lower = written(grams.withColumns(smoothed).select(
            "gram", "p_yes", "p_no", F.round(change * SCALE).cast("long").alias("change")), f"url-model-{k}")
        levels.append(lower.select("gram", "change"))
    return reduce(DataFrame.unionByName, levels)


def scored(urls: DataFrame, model: DataFrame) -> DataFrame:
    """``urls`` with ``score``: the mean log ratio per character of ``text``; 0 for an empty text."""
    rows = urls.withColumn("_row", F.monotonically_increasing_id())
    grams = rows.select("*", F.explode_outer(_grams(F.col("text"))).alias("gram"))
    total = F.coalesce(F.sum("change"), F.lit(0)) / F.greatest(F.length("text"), F.lit(1)) / SCALE
    return grams.join(model, "gram", "left").groupBy("_row", *urls.columns).agg(total.alias("score")).drop("_row")


def calibrated_cut(judged: DataFrame) -> float:
    """The score from which on URLs are accepted, with the lowest mean error rate of both classes.

    From (score, accepted), counted in bins of a hundredth; 0 if either class is missing.
    """
    bins = (judged.groupBy(F.floor(F.col("score") * 100).alias("bin"))
            .agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
            .selectExpr("bin", "sum(yes) OVER (ORDER BY bin) - yes AS missed", "sum(no) OVER (ORDER BY bin DESC) AS let_in",
                        "sum(yes) OVER () AS yes", "sum(no) OVER () AS no").where("yes > 0 AND no > 0"))
    best = bins.orderBy(F.col("missed") / F.col("yes") + F.col("let_in") / F.col("no"), F.abs("bin"), "bin").limit(1).collect()
    return best[0]["bin"] / 100 if best else 0.0


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Per row of ``pages`` (page_id, url): host, path, the rule that fits or null, verdict, and the score
    of URLs without a rule.

    A URL that is null or has no ``://`` has an empty host and path, fits no rule and scores 0. Repeated
    rows are judged one by one; without rule-judged URLs every score is 0 and the verdict ``allow``.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    text = F.translate(F.concat("host", lower_ascii(F.col("path"))), "123456789", "000000000")
    judged = parts.select("*", matching_rule(F.col("host"), F.col("path"), rules).alias("match"), text.alias("text"))
    known = judged.where(F.col("match").isNotNull()).select("text", (F.col("match.verdict") == "allow").alias("accepted"))
    kept_out = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    model = language_models(known.where(~kept_out))
    if model.count() <= MAX_BROADCAST_GRAMS:
        model = F.broadcast(model)
    cut = calibrated_cut(scored(known.where(kept_out), model))
    by_rule = judged.where(F.col("match").isNotNull()).select(
        "page_id", "host", "path", "match.rule", "match.verdict", F.lit(None).cast("double").alias("score"))
    by_model = scored(judged.where(F.col("match").isNull()).drop("match"), model).select(
        "page_id", "host", "path", F.lit(None).cast("string").alias("rule"),
        F.when(F.col("score") >= cut, "allow").otherwise("block").alias("verdict"), "score")
    return by_rule.unionByName(by_model)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep by their URLs."""
    return judge_urls(table(spark, data_dir, "pages"))

"""Allow or block page addresses by rules and by their host's reputation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import qcol
from quarry.llm.posteriors import add_level
from quarry.session import ensure_checkpoint_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule (host and path in one string) that fits, or NULL.

    A rule fits its host and all subdomains where the path starts with the
    rule's path.  Of equally long rules, the one with the longer host wins.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r.find("/"))):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_reputations(urls: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Posterior rate of good pages for every host in ``urls``.

    ``urls`` has a column ``host``; ``outcomes`` has ``host`` and ``good`` (1 or
    0) of judged pages.  The beta-binomial prior of a host is the rate of its
    registered domain (its last two labels), whose prior is its suffix's (the
    last label), whose prior is the rate of all judged pages.  Returns
    ``host``, ``rate`` and ``upper``, the rate plus two posterior deviations.
    """
    judged = outcomes.where("host IS NOT NULL AND good IS NOT NULL").groupBy("host").agg(
        F.sum("good").cast("double").alias("good"), F.count("*").cast("double").alias("total")
    )
    hosts = urls.select("host").distinct().join(judged, "host", "full").na.fill(0.0, ["good", "total"])
    hosts = hosts.select(
        "*", F.substring_index("host", ".", -2).alias("domain"), F.substring_index("host", ".", -1).alias("suffix")
    ).checkpoint()
    seen = hosts.agg(F.sum("good").alias("good"), F.sum("total").alias("total")).first()
    overall = ((seen.good or 0.0) + 1) / ((seen.total or 0.0) + 2)
    levels = hosts.withColumn("overall", F.lit(overall))
    for key, parent in (("suffix", "overall"), ("domain", "suffix_rate"), ("host", "domain_rate")):
        levels = add_level(levels, [key], parent, f"{key}_rate")
    rate = F.col("host_rate")
    return levels.select(
        "host", rate.alias("rate"), (rate + 2 * F.sqrt(rate * (1 - rate) / (F.col("host_rate_weight") + 1))).alias("upper")
    )


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Mapping[str, str],
    id_col: str = "page_id",
    url_col: str = "url",
    least_rate: float = 0.5,
) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``rate`` for every page.

    The longest fitting rule decides.  Other pages are blocked only if their
    host is surely bad: even the upper posterior bound of its rate of good
    pages is under ``least_rate``.  A NULL address, or one without ``://``, has
    an empty host and path and goes by the rate of all judged pages.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    located = pages.select(qcol(id_col).alias("id"), url_host(qcol(url_col)).alias("host"), url_path(qcol(url_col)).alias("path"))
    known = host_reputations(located, outcomes)
    rule = F.col("rule")
    verdict = F.lit(None).cast("string")
    for name, what in rules.items():
        verdict = F.when(rule == name, F.lit(what)).otherwise(verdict)
    return (
        located.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
        .join(known, "host", "left")
        .select(
            F.col("id").alias(id_col),
            "host",
            "path",
            "rule",
            F.coalesce(verdict, F.when(F.col("upper") < least_rate, "block").otherwise("allow")).alias("verdict"),
            "rate",
        )
    )

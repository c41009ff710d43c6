"""Judge pages by URL rules and, where no rule fits, by the reputation of their host.

Labelled pages say how often a host's pages were bad. Hosts with few labels say
little by themselves, so each estimate is shrunk through beta-binomial priors:
the suffix toward all pages, the registered domain toward its suffix, the host
toward its domain. How strongly is estimated from how much the groups of a
level differ. A host is blocked only if even the lower bound of its bad share
is high.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import Stages, broadcast_if_small

#: Second-level names under which domains are registered, as in ``example.co.uk``.
PUBLIC_SECOND_LEVELS = ("ac", "co", "com", "edu", "gov", "net", "org")

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, _URL, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, else null.

    A rule such as ``example.com/en/`` fits its host, all subdomains of it, and
    the paths that start with its path.
    """
    fits = []
    for rule, verdict in rules:
        rule_host, slash, rule_path = rule.partition("/")
        on_host = (host == rule_host) | F.endswith(host, F.lit("." + rule_host))
        found = F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(on_host & F.startswith(path, F.lit(slash + rule_path)), found))
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def prior_strength(groups: DataFrame) -> float:
    """How many labels a level's prior is worth, by the method of moments.

    ``groups`` has a row ``(n, bad)`` for each group; only seven sums leave it.
    """
    n, rate = F.col("n"), F.col("bad") / F.col("n")
    s = groups.filter("n > 0").agg(
        F.count("*").alias("k"), F.sum(n).alias("n"), F.sum("bad").alias("bad"), F.sum(n * n).alias("nn"),
        F.sum(n * rate * rate).alias("nrr"),
    ).first()
    if s["k"] < 2:
        return 1.0
    mean = s["bad"] / s["n"]
    within = mean * (1 - mean)
    room = s["n"] - s["nn"] / s["n"] - (s["k"] - 1)
    if within == 0 or room <= 0:
        return 1.0
    spread = (s["nrr"] - s["n"] * mean * mean - (s["k"] - 1) * within) / (room * within)
    return min(max(1 / spread - 1, 1.0), 1e4) if spread > 0 else 1e4


def host_reputation(pages: DataFrame, z: float = 1.64) -> DataFrame:
    """``(host, n, bad, bad_share, bad_share_low)`` for every host of ``pages(host, bad)``.

    ``bad`` is null for pages without a label. ``bad_share_low`` lies ``z``
    posterior standard deviations below the mean. Without any label, every share is 0.5.
    """
    stages = Stages(pages.sparkSession, "host_reputation")
    names = F.split("host", r"\.")
    nested = (F.size(names) > 2) & F.get(names, F.size(names) - 2).isin(*PUBLIC_SECOND_LEVELS) & (F.length(F.element_at(names, -1)) == 2)
    hosts = pages.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad"))
    hosts = hosts.withColumns(
        {
            "suffix": F.when(nested, F.substring_index("host", ".", -2)).otherwise(F.substring_index("host", ".", -1)),
            "domain": F.when(nested, F.substring_index("host", ".", -3)).otherwise(F.substring_index("host", ".", -2)),
        }
    )
    hosts = stages.store(hosts, "hosts")
    domains = stages.store(hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")), "domains")
    suffixes = stages.store(domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")), "suffixes")
    every = suffixes.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    mean = (every["bad"] + 1) / (every["n"] + 2) if every["n"] else 0.5

    def shrunk(groups: DataFrame, toward: Column) -> tuple[Column, float]:
        strength = prior_strength(groups)
        return (F.col("bad") + strength * toward) / (F.col("n") + strength), strength

    suffix_share, _ = shrunk(suffixes, F.lit(mean))
    suffixes = broadcast_if_small(suffixes.select("suffix", suffix_share.alias("suffix_share")))
    domain_share, _ = shrunk(domains, F.col("suffix_share"))
    domains = domains.join(suffixes, "suffix").select("domain", domain_share.alias("domain_share"))
    domains = broadcast_if_small(stages.store(domains, "domain_shares"))
    share, strength = shrunk(hosts, F.col("domain_share"))
    deviation = F.sqrt(share * (1 - share) / (F.col("n") + strength + 1))
    return hosts.join(domains, "domain").select(
        "host", "n", "bad", share.alias("bad_share"), F.greatest(share - z * deviation, F.lit(0.0)).alias("bad_share_low")
    )


def judge_pages(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[tuple[str, str]] = (),
    max_bad_share: float = 0.5,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """``(id, host, path, rule, verdict, bad_share)`` for every row of ``pages``.

    ``outcomes(id, bad)`` labels some pages; its ids must be unique. ``verdict``
    is the longest fitting rule's, else ``block`` where the lower bound of the
    host's bad share exceeds ``max_bad_share``, else ``allow``. A null URL, or
    one without ``://``, has an empty host and path and is judged like any
    other host. Repeated pages and null ids give a row each.
    """
    stages = Stages(pages.sparkSession, "judge_pages")
    parts = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    outcomes = outcomes.select(F.col(id_col).alias("id"), F.col("bad").cast("boolean").alias("bad"))
    known = stages.store(host_reputation(parts.join(outcomes, "id", "left").select("host", "bad")), "reputation")
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("bad_share_low") > max_bad_share, "block").otherwise("allow")
    return (
        parts.join(broadcast_if_small(known.select("host", "bad_share", "bad_share_low")), "host")
        .withColumn("found", rule)
        .select(
            F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
            F.coalesce("found.verdict", by_host).alias("verdict"), "bad_share",
        )
    )

"""Filter web pages by address rules and, where no rule applies, by the link neighbourhood of their host.

Rules give the first judgement.  Hosts whose pages they allow are seeds of trust, hosts whose pages they block are seeds of
distrust, each in proportion to the share of the host's pages.  Trust follows links forward (good hosts seldom link to bad
ones) as personalised PageRank.  Distrust follows them backward: a host takes on the mean distrust of where its own links
lead, damped, so it doesn't matter how many others link there too.  A host is blocked if its distrust reaches the threshold
and exceeds its trust.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.sources.tables import checkpoint_root, read_table

#: (verdict, rule): a host with all its subdomains, and the start of a path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
DAMPING = 0.85
#: Distrust of a host as a multiple of what a fully blocked host without links has.
BLOCK_FROM = 0.5
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """From the first '://' to the next '/', '?' or '#'; empty without '://'."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """From the end of the host to the next '?' or '#'."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """(verdict, rule) of the longest rule that fits; NULL if none does."""
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + domain) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def host_scores(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = 1e-3) -> DataFrame:
    """(host, trust, distrust) spread from ``seeds`` (host, trust, distrust) over ``links`` (source,
    target, n).  Scores are in units of a seed that nothing links to."""
    checkpoint_root(seeds.sparkSession)
    out = links.groupBy("source").agg(F.sum("n").alias("out"))
    edges = links.join(out, "source").select("source", "target", (F.col("n") / F.col("out")).alias("share")).checkpoint()
    scores, moved = seeds.checkpoint(), edges.limit(1).count()
    while moved > tolerance:
        forward = edges.join(scores, F.col("source") == F.col("host")).select(
            F.col("target").alias("host"), (damping * F.col("trust") * F.col("share")).alias("trust"), F.lit(0.0).alias("distrust"))
        back = edges.join(scores, F.col("target") == F.col("host")).select(
            F.col("source").alias("host"), F.lit(0.0).alias("trust"), (damping * F.col("distrust") * F.col("share")).alias("distrust"))
        before = scores.select("host", F.col("trust").alias("trust_before"), F.col("distrust").alias("distrust_before"))
        now = seeds.unionByName(forward).unionByName(back).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        change = F.greatest(F.abs(F.col("trust") - F.coalesce("trust_before", F.lit(0.0))),
                            F.abs(F.col("distrust") - F.coalesce("distrust_before", F.lit(0.0))))
        compared = now.join(before, "host", "left").select("host", "trust", "distrust", change.alias("change")).checkpoint()
        moved = compared.agg(F.max("change")).first()[0] or 0.0
        scores = compared.drop("change")
    return scores


def judged_pages(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, page_id: str = "page_id",
                 url: str = "url", html: str = "html", block_from: float = BLOCK_FROM) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    A NULL address, or one without '://', has an empty host and path; such pages share the host ''.  Pages without HTML
    have no links.  Links of a host to itself say nothing and are ignored.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    located = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"), longest_rule(host, path, rules).alias("found"))
    share = lambda verdict: F.avg(F.when(F.col("found.verdict") == verdict, 1.0).otherwise(0.0))
    seeds = located.groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    links = (pages.select(host.alias("source"), F.explode(F.array_distinct(F.regexp_extract_all(html, F.lit(LINK), F.lit(1)))).alias("target"))
             .select("source", lower_ascii(F.col("target")).alias("target")).where("source != target")
             .groupBy("source", "target").agg(F.count("*").alias("n")))
    suspect = (host_scores(seeds, links).where((F.col("distrust") >= block_from) & (F.col("distrust") > F.col("trust")))
               .select("host", F.lit("block").alias("by_links")))
    open_, ruled = located.where("found is null"), located.where("found is not null")
    verdicts = open_.join(suspect, "host", "left").select(
        "page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.coalesce("by_links", F.lit("allow")).alias("verdict"))
    return ruled.select("page_id", "host", "path", "found.rule", "found.verdict").unionByName(verdicts)


def run_judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page with the rule that applies and the verdict."""
    return judged_pages(read_table(spark, tables_dir, "pages"))

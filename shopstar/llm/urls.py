"""URL filters: explicit rules first, then a template tree per host learned from what rules decide.

Paths become templates: segments that are numbers or identifiers, and segments with many rarely
repeated siblings, turn into wildcards. Pages that a rule decides label their template. A branch whose
share of blocked pages doesn't differ from its siblings' is merged with them. A template is rejected if
its blocked share, smoothed towards the same template on all hosts, reaches one half.

All counts are grouped per host and template before they are joined, so a host with a third of all
pages is as cheap as many small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.text import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: Verdict by host and path. A rule holds for subdomains too and for paths that begin with its own.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
         "com/fr/": "allow", "com/de/": "block"}


def matching_rule(host: F.Column, path: F.Column, rules: dict[str, str]) -> F.Column:
    """The longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        own, slash, rest = rule.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _segments(path: F.Column) -> F.Column:
    """Path segments, with numbers as {n} and other segments that hold a digit as {id}."""
    return F.transform(F.filter(F.split(path, "/"), lambda s: s != ""), lambda s: (
        F.when(s.rlike(r"^[0-9]+$"), "{n}").when(s.rlike(r"[0-9]"), "{id}").otherwise(s)))


def template_tree(pages: DataFrame, many: int = 20, rare: float = 3.0) -> DataFrame:
    """Templates of each host: host, segments, template, pages, labelled and blocked counts.

    ``pages`` has host, segments and label (1 blocked, 0 allowed, null). A segment becomes a wildcard
    where its parent has at least ``many`` different children of fewer than ``rare`` pages each on
    average.
    """
    paths = stored(pages.groupBy("host", "segments").agg(
        F.count("*").alias("pages"), F.count("label").alias("labelled"),
        F.coalesce(F.sum("label"), F.lit(0)).alias("blocked")), "url-paths")
    steps = paths.select("host", "segments", "pages", F.posexplode("segments").alias("at", "segment")
                         ).withColumn("parent", F.slice("segments", F.lit(1), F.col("at")))
    wild = (steps.groupBy("host", "parent", "segment").agg(F.sum("pages").alias("n"))
            .groupBy("host", "parent").agg(F.count("*").alias("kinds"), F.sum("n").alias("n"))
            .where((F.col("kinds") >= many) & (F.col("n") < rare * F.col("kinds")))
            .select("host", "parent", F.lit(True).alias("wild")))
    marked = (steps.join(stored(wild, "url-wild"), ["host", "parent"], "left")
              .where("wild").groupBy("host", "segments").agg(F.collect_set("at").alias("wild")))
    general = F.transform("segments", lambda s, i: F.when(
        F.coalesce(F.array_contains("wild", i), F.lit(False)), "*").otherwise(s))
    return paths.join(marked, ["host", "segments"], "left").select(
        "host", "segments", F.array_join(general, "/").alias("template"), "pages", "labelled",
        "blocked")


def _rates(tree: DataFrame, *keys: str) -> DataFrame:
    return tree.groupBy(*keys).agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("b"))


def template_verdicts(tree: DataFrame, strength: float = 5.0, z: float = 2.0) -> DataFrame:
    """host, segments and purity: the smoothed blocked share of each path's (merged) template."""
    branch = F.regexp_replace("template", r"[^/]+$", "")  # siblings share all but the last segment
    tree = tree.withColumn("branch", branch)
    own = _rates(tree, "host", "branch", "template")
    siblings = _rates(tree, "host", "branch").toDF("host", "branch", "sn", "sb")
    everywhere = _rates(tree, "template").toDF("template", "en", "eb")
    total = _rates(tree).toDF("tn", "tb")
    share = F.col("sb") / F.greatest("sn", F.lit(1))
    spread = F.sqrt(share * (1 - share) / F.greatest("n", F.lit(1)))
    apart = (F.col("n") > 0) & (F.abs(F.col("b") / F.greatest("n", F.lit(1)) - share) > z * spread)
    prior = (F.col("eb") + strength * (F.coalesce("tb", F.lit(0)) + 1) / (F.coalesce("tn", F.lit(0)) + 2)
             ) / (F.col("en") + strength)
    # without labels of its own, a branch says nothing about its siblings' templates elsewhere
    n = F.when(apart | (F.col("n") == 0), F.col("n")).otherwise(F.col("sn"))
    b = F.when(apart | (F.col("n") == 0), F.col("b")).otherwise(F.col("sb"))
    scored = (own.join(siblings, ["host", "branch"]).join(everywhere, "template")
              .crossJoin(F.broadcast(total))
              .select("host", "template", ((b + strength * prior) / (n + strength)).alias("purity")))
    return tree.join(scored, ["host", "template"]).select("host", "segments", "template", "purity")


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """allow or block for every page, by its longest rule or else by its path's template.

    Returns page_id, host, path, rule, verdict, template and purity. A null url, or one without
    ``://``, has an empty host and path and is judged by the template of those. Repeated rows are
    judged alike and all count; an empty table gives an empty result.
    """
    url = F.coalesce(url_col, F.lit(""))
    parts = pages.select(
        F.col(id_col).alias("page_id"),
        F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER).alias("host"),
        F.regexp_extract(url, _URL, 2).alias("path"))
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = [rule for rule, verdict in rules.items() if verdict == "block"]
    ruled = ruled.withColumn("label", F.col("rule").isin(blocked).cast("int")).withColumn(
        "segments", _segments(F.col("path")))
    known = stored(template_verdicts(stored(template_tree(ruled), "url-tree")), "url-templates")
    verdict = F.when(F.coalesce("label", (F.col("purity") >= 0.5).cast("int")) == 1, "block")
    return ruled.join(known, ["host", "segments"], "left").select(
        "page_id", "host", "path", "rule", verdict.otherwise("allow").alias("verdict"), "template",
        "purity")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages to keep by their address alone."""
    return judge_urls(spark.read.parquet(f"{source_dir}/pages.parquet"))

"""URL filtering with fixed rules and a learned tree of path templates.

Fixed rules name a host, which includes its subdomains, and the beginning of a
path. URLs that a rule decides are also the labelled examples for the rest:

1. Each host has a tree of path segments. From the top, a segment stays as it is
   if it is common under its parent, on the host or over all hosts; rare ones such
   as ids and titles are merged into one wildcard branch, which turns paths into
   templates like ``/en/*``.
2. The share of blocked URLs of a template is smoothed with that of the same
   template on all hosts, and that one with the share of all labelled URLs.
3. A host's branch that does not differ significantly from the template's share
   on all hosts is merged with it; small branches thus follow the large ones.
4. URLs of templates whose smoothed share reaches ``min_purity`` are blocked.

Everything is grouping and joining of URLs by host and template.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.store import ensure_checkpoint_dir

#: (host and path, verdict); the longest rule that fits a URL decides.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def fitting_rule(rules: tuple[tuple[str, str], ...]) -> Column:
    """Struct (size, rule, verdict) of the longest rule that fits ``host`` and ``path``, or null."""
    options = []
    for rule, outcome in rules:
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        options.append(F.when(fits, F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(outcome).alias("verdict"))))
    return F.array_max(F.array(*options))


def common_segments(branches: DataFrame, parent: list[str], min_share: float, min_count: int) -> DataFrame:
    """The segments under each ``parent`` that repeat, from ``branches`` with the number of URLs ``_n``.

    A segment with a share of ``min_share`` is common. So is one with more URLs than
    there could be others of its size, or with ``min_count`` times the average of its
    parent: sections are few and repeat often, ids are many and repeat little.
    """
    sizes = branches.groupBy(*parent, "_segment").agg(F.sum("_n").alias("_n"))
    parents = sizes.groupBy(*parent).agg(F.sum("_n").alias("_all"), F.avg("_n").alias("_average"))
    enough = F.least(min_share * F.col("_all"), F.sqrt("_all"), min_count * F.col("_average"))
    return sizes.join(parents, parent).filter((F.col("_n") >= min_count) & (F.col("_n") >= enough)).select(*parent, "_segment")


def with_templates(urls: DataFrame, min_share: float, min_count: int) -> DataFrame:
    """Add ``template``: the path with rare segments replaced by ``*``.

    The tree grows level by level for as long as a branch has ``min_count`` URLs
    with a further segment; below smaller ones no segment can be common, and one
    ``*`` stands for the rest of the path.
    """
    rest = urls.withColumn("_segments", F.split(F.regexp_replace("path", "^/|/$", ""), "/")).withColumn("template", F.lit(""))
    done, level = [], 0
    while True:
        rest = rest.withColumn("_segment", F.get("_segments", F.lit(level)))
        branches = rest.groupBy("host", "template", "_segment").agg(F.count(F.lit(1)).alias("_n"))
        everywhere = common_segments(branches, ["template"], min_share, min_count)
        common = common_segments(branches, ["host", "template"], min_share, min_count).unionByName(
            branches.join(everywhere, ["template", "_segment"], "left_semi").select("host", "template", "_segment")).distinct().withColumn(
            "_common", F.lit(True))
        step = F.when(F.col("_common"), F.concat(F.lit("/"), "_segment")).otherwise("/*")
        placed = rest.join(common, ["host", "template", "_segment"], "left").withColumn(
            "template", F.concat("template", step)).drop("_segment", "_common").checkpoint()
        level += 1
        done.append(placed.filter(F.size("_segments") <= level))
        rest = placed.filter(F.size("_segments") > level)
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, done).drop("_segments")
        crowded = rest.groupBy("template").count().filter(F.col("count") >= min_count).select("template")
        done.append(rest.join(crowded, "template", "left_anti").withColumn("template", F.concat("template", F.lit("/*"))))
        rest = rest.join(crowded, "template", "left_semi")


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, min_purity: float = 0.7, prior: float = 10.0,
               z: float = 2.0, min_share: float = 0.05, min_count: int = 5) -> DataFrame:
    """One row per row of ``pages``: page_id, host, path, rule, verdict, and the template and its smoothed share.

    ``prior``: how many URLs the share of the wider group counts for. ``z``:
    standard errors by which a host's branch must differ to stay separate.

    A null URL and one without ``://`` have an empty host and path; no rule fits
    them, and like every URL without labelled examples of its template they
    follow the share of all labelled URLs. Repeated rows are judged alike. Other
    columns are ignored.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    url = F.coalesce("url", F.lit(""))
    urls = pages.select("page_id", F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER).alias("host"),
                        F.regexp_extract(url, PARTS, 2).alias("path"))
    placed = with_templates(urls.withColumn("_rule", fitting_rule(rules)), min_share, min_count)
    branches = placed.groupBy("host", "template").agg(
        F.count("_rule").alias("_n"), F.count_if(F.col("_rule.verdict") == "block").alias("_blocked"))
    total = branches.agg(F.sum("_n"), F.sum("_blocked")).first()
    overall = (total[1] or 0) / total[0] if total[0] else 0.0
    shared = branches.groupBy("template").agg(
        ((F.sum("_blocked") + prior * overall) / (F.sum("_n") + prior)).alias("_shared"))
    own = (F.col("_blocked") + prior * F.col("_shared")) / (F.col("_n") + prior)
    error = F.sqrt(F.col("_shared") * (1 - F.col("_shared")) / F.greatest("_n", F.lit(1)))
    differs = F.abs(F.col("_blocked") / F.greatest("_n", F.lit(1)) - F.col("_shared")) > z * error
    judged = branches.join(shared, "template").select(
        "host", "template", F.when((F.col("_n") > 0) & differs, own).otherwise(F.col("_shared")).alias("purity"))
    return placed.join(judged, ["host", "template"]).select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", F.when(F.col("purity") >= min_purity, "block").otherwise("allow")).alias("verdict"),
        "template", "purity")


def url_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))

"""URL filtering by rules and by a tree of path templates for each host.

Rules name a host with all its subdomains and the start of a path; the longest
rule that fits decides.  Other URLs are judged by the template of their path:

1. a path segment stays as it is where it is frequent among the host's segments
   at that depth, otherwise it becomes the wildcard ``*``;
2. templates that differ only in their last fixed segment are branches of one
   node; a branch whose share of blocked pages does not differ significantly
   from that of its siblings is merged with them;
3. a template is rejected if rules decide at least ``MIN_DECIDED`` of its pages and
   the share of blocked ones among these, smoothed towards one half, reaches
   ``min_purity``.

Defined cases: a null URL or one without ``://`` has an empty host and path and
is allowed unless a rule fits; repeated rows are judged alike; without any page
that a rule decides, no template is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nubila.llm.common import lower_ascii, saved
from nubila.sources.tables import read_table


@dataclass(frozen=True)
class UrlRule:
    """``allow`` or ``block`` for a host, its subdomains and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

FIXED_SHARE = 0.02  # of a host's segments at one depth, for a segment to stay fixed
MIN_PURITY = 0.9
MIN_DECIDED = 0.5  # of a template's pages, so that a few blocked ones do not speak for the others
PRIOR_PAGES = 2.0  # weight of the even prior, in pages
SIGNIFICANT = 2.0  # standard errors


def host_and_path(url: Column) -> tuple[Column, Column]:
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    return lower_ascii(F.regexp_extract(rest, "^([^/?#]*)", 1)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _first_rule(rules: tuple[UrlRule, ...], host: Column, path: Column, field: str) -> Column:
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        out = F.when(rule.fits(host, path), getattr(rule, field)).otherwise(out)
    return out


def path_templates(urls: DataFrame, fixed_share: float = FIXED_SHARE) -> DataFrame:
    """Adds ``template``, an array of fixed segments and ``*``, to rows with ``host`` and ``path``."""
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    seen = (
        urls.select("host", F.posexplode(segments).alias("depth", "segment"))
        .groupBy("host", "depth", "segment")
        .count()
    )
    totals = seen.groupBy("host", "depth").agg(F.sum("count").alias("total"))
    fixed = (  # at most 1 / fixed_share segments for each host and depth
        seen.where("count > 1")
        .join(totals, ["host", "depth"])
        .where(F.col("count") >= fixed_share * F.col("total"))
        .groupBy("host")
        .agg(F.collect_list(F.struct("depth", "segment")).alias("fixed"))
    )
    known = F.coalesce("fixed", F.array().cast("array<struct<depth:int,segment:string>>"))
    template = F.transform(
        segments,
        lambda s, i: F.when(F.array_contains(known, F.struct(i.alias("depth"), s.alias("segment"))), s).otherwise("*"),
    )
    fixed = saved(fixed, "fixed-segments")  # of known size, so the planner need not shuffle by host
    return urls.join(fixed, "host", "left").withColumn("template", template).drop("fixed")


def rejected_templates(pages: DataFrame, min_purity: float = MIN_PURITY) -> DataFrame:
    """The ``(host, template)`` pairs to reject, from pages whose ``verdict`` is set where a rule decided."""
    leaves = pages.groupBy("host", "template").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count("verdict").alias("decided"),
        F.count(F.when(F.col("verdict") == "block", 1)).alias("blocked"),
    )
    last = F.size("template") - F.array_position(F.reverse(F.transform("template", lambda s: s != "*")), True)
    parent = F.transform("template", lambda s, i: F.when(i == last, "*").otherwise(s))
    leaves = leaves.withColumn("parent", parent)
    sums = leaves.groupBy("host", "parent").agg(*[F.sum(c).alias(f"all_{c}") for c in ("pages", "blocked")])
    branches = leaves.join(sums, ["host", "parent"])
    others = F.col("all_pages") - F.col("pages")
    share = F.col("all_blocked") / F.col("all_pages")
    error = F.sqrt(share * (1 - share) * (1 / F.col("pages") + 1 / F.greatest(others, F.lit(1))))
    apart = F.abs(F.col("blocked") / F.col("pages") - (F.col("all_blocked") - F.col("blocked")) / F.greatest(others, F.lit(1)))
    branches = branches.withColumn(
        "node", F.when((others > 0) & (apart <= SIGNIFICANT * error), F.col("parent")).otherwise(F.col("template"))
    )
    purity = (F.sum("blocked") + PRIOR_PAGES / 2) / (F.sum("decided") + PRIOR_PAGES)
    decided = F.sum("decided") / F.sum("pages")
    nodes = branches.groupBy("host", "node").agg(purity.alias("purity"), decided.alias("decided"))
    nodes = nodes.where((F.col("purity") >= min_purity) & (F.col("decided") >= MIN_DECIDED))
    return branches.join(nodes, ["host", "node"], "left_semi").select("host", "template")


def judged_urls(df: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """Each page's id, ``host``, ``path``, the ``rule`` that decided (or null) and the ``verdict``."""
    host, path = host_and_path(F.col(url_col))
    parsed = df.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    by_rule = {f: _first_rule(rules, F.col("host"), F.col("path"), f) for f in ("name", "verdict")}
    parsed = parsed.select("*", by_rule["name"].alias("rule"), by_rule["verdict"].alias("verdict"))
    pages = saved(path_templates(parsed), "url-templates")
    rejected = saved(rejected_templates(pages).withColumn("rejected", F.lit("block")), "rejected-templates")
    return pages.join(rejected, ["host", "template"], "left").select(
        F.col("id").alias(id_col),
        "host",
        "path",
        "rule",
        F.coalesce("verdict", "rejected", F.lit("allow")).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"),
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block for every fetched page."""
    return judged_urls(read_table(spark, base_dir, "pages"))

"""Judge URLs by rules and, where no rule fits, by what is known of similar URLs.

Every host has a tree of path templates, one level per segment: segments that
vary from page to page (numbers, identifiers, long slugs) become ``*``.  Pages
that a rule decides are the labelled examples, and a caller may add others.  A
branch whose share of blocked examples cannot be told from its parent's is merged
into the parent; otherwise its own share counts, smoothed towards the parent's.
A page is blocked if almost all of the deepest branch with examples on its path
is; examples elsewhere on its host say nothing of it.  All of it is built-in SQL
functions: branches are counted for all hosts and depths at once, and a template's
shares are then worked out along its path.

Defined cases: a null URL or one without ``://`` has an empty host and path
and is allowed unless its template says otherwise; repeated rows are judged
alike, and repeated examples count each time; examples with a null label are
left out; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A segment with a digit or of this many characters varies from page to page.
SLUG_CHARACTERS = 24
#: Weight of the parent's share in a branch's, in examples.
SMOOTHING = 5.0
#: Share of blocked examples from which a template is blocked.
BLOCKED_PURITY = 0.9
#: Standard errors within which a branch counts as similar to its parent.
SIMILAR = 2.0


@dataclass(frozen=True)
class UrlRule:
    """``site`` is a host and a path prefix, such as ``example.org/es/``."""

    site: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        own_host, slash, own_path = self.site.partition("/")
        return ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(slash + own_path)


RULES = (
    UrlRule("org/", "allow"),
    UrlRule("example.org/es/", "block"),
    UrlRule("example.org/en/1", "block"),
    UrlRule("com/fr/", "allow"),
    UrlRule("com/de/", "block"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL, both empty if it has no ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def rule_for(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of site and verdict; null if none does."""
    found = F.lit(None).cast("struct<site:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.site)):
        found = F.when(rule.fits(host, path), F.struct(F.lit(rule.site).alias("site"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def template(path: Column) -> Column:
    """The segments of a path, variable ones as ``*``."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(segments, lambda s: F.when(s.rlike("[0-9]") | (F.length(s) >= SLUG_CHARACTERS), "*").otherwise(s))


def branches(host: Column, path: Column) -> Column:
    """Keys of the branches that a path runs through, from its host down to its whole template."""
    segments = template(path)
    steps = F.when(F.size(segments) > 0, segments).otherwise(F.array(F.lit("")))  # a start page is a branch of its own
    return F.aggregate(steps, F.array(F.xxhash64(host)), lambda keys, s: F.concat(keys, F.array(F.xxhash64(F.element_at(keys, -1), s))))


def blocked_templates(examples: DataFrame, templates: DataFrame) -> DataFrame:
    """Which ``templates`` (host, branches) to block, as (host, leaf), from ``examples`` with ``blocked`` (1 or 0) too."""
    counts = (examples.select("host", "blocked", F.explode("branches").alias("branch"))
              .groupBy("host", "branch").agg(F.count("*").alias("n"), F.sum("blocked").alias("b")))

    def share(parent: Column, branch: Column) -> Column:
        n, b = branch["n"], branch["b"]
        similar = F.abs(b / n - parent) <= SIMILAR * F.sqrt(parent * (1 - parent) / n)
        return F.when((branch["depth"] > 0) & similar, parent).otherwise((b + SMOOTHING * parent) / (n + SMOOTHING))

    known = (templates.select("host", F.element_at("branches", -1).alias("leaf"), "branches").dropDuplicates(["host", "leaf"])
             .select("host", "leaf", F.posexplode("branches").alias("depth", "branch")).join(counts, ["host", "branch"])
             .groupBy("host", "leaf").agg(F.sort_array(F.collect_list(F.struct("depth", "n", "b"))).alias("known")))
    return known.where((F.size("known") > 1) & (F.aggregate("known", F.lit(0.5), share) >= BLOCKED_PURITY)).select("host", "leaf")


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = RULES, *, labelled: DataFrame | None = None, id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """Return the id column, host, path, rule (null if none fits) and verdict of every URL.

    ``labelled`` holds further examples: URLs and ``blocked``, 1 for a page that
    should not be used and 0 for a good one.
    """
    host, path = url_parts(F.col(url_column))
    judged = (pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
              .withColumn("by", rule_for(F.col("host"), F.col("path"), rules))
              .withColumn("branches", branches(F.col("host"), F.col("path"))))
    examples = judged.where("by IS NOT NULL").select("host", "branches", (F.col("by.verdict") == "block").cast("int").alias("blocked"))
    if labelled is not None:
        examples = examples.unionByName(labelled.where("blocked IS NOT NULL").select(
            host.alias("host"), branches(host, path).alias("branches"), F.col("blocked").cast("int").alias("blocked")))
    rejected = blocked_templates(examples, judged.where("by IS NULL")).withColumn("rejected", F.lit(True))
    return (judged.withColumn("leaf", F.element_at("branches", -1)).join(rejected, ["host", "leaf"], "left")
            .select(F.col("id").alias(id_column), "host", "path", F.col("by.site").alias("rule"),
                    F.coalesce("by.verdict", F.when(F.col("rejected"), "block"), F.lit("allow")).alias("verdict")))

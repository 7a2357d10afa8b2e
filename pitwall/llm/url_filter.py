"""Filter URLs by host rules and, beyond them, by a tree of path templates.

Rules decide the URLs they fit; the longest wins.  The other URLs are judged by
the company they keep.  Each host's paths form a tree whose variable segments,
such as article numbers, are wildcards.  Branches of a host that don't differ
significantly in their share of blocked pages are merged, and a template is
rejected when its smoothed share of pages known to be bad is high.  Only built-in
SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.words import read_table
from pitwall.session import checkpoint_root

# Host and path start, and what to do with the URLs that fit.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
# A segment with fewer pages in its branch is variable.
LITERAL_PAGES = 3
# Where most values are rare, a literal segment has this many times a value's mean number of pages.
STANDS_OUT = 10
# Branches merge unless their shares differ by more than this many standard errors.
SAME_BRANCH = 2.0
# Pages that the overall share counts for in each template's share.
PRIOR_PAGES = 4.0
REJECT_FROM = 0.8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without ``://`` or for null."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or null."""
    longest_first = sorted(rules, key=lambda r: -len(r[0]))

    def fits(rule: str) -> Column:
        name, start = rule.split("/", 1)
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)

    found = [F.when(fits(r), F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict"))) for r, v in longest_first]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def literal_segments(paths: DataFrame) -> DataFrame:
    """The segments (host, template, segment) that are branches of their own.

    Needs these columns and n, a number of pages; ``template`` is the branch
    that the segment stands in.  Where most pages of a branch have values that
    recur, every recurring one is literal.  Where most values are rare, such as
    names of articles, only those are that have far more pages than usual.
    """
    counts = paths.filter("segment is not null").groupBy("host", "template", "segment").agg(F.sum("n").alias("count"))
    recurs = F.col("count") >= LITERAL_PAGES
    branches = counts.groupBy("host", "template").agg(
        F.sum("count").alias("all"), F.count("*").alias("values"), F.sum(F.when(recurs, F.col("count")).otherwise(0)).alias("recurring"))
    return (counts.filter(recurs & ~F.col("segment").rlike(r"^\d+(\.\w+)?$")).join(branches, ["host", "template"])
            .filter((2 * F.col("recurring") >= F.col("all")) | (F.col("count") * F.col("values") >= STANDS_OUT * F.col("all")))
            .select("host", "template", "segment", F.lit(True).alias("literal")))


def path_templates(pages: DataFrame) -> DataFrame:
    """``pages`` (host, path, ...) with ``template``: the path with ``*`` for variable segments.

    The tree grows by one depth at a time, so each segment is judged among the
    pages of its own branch.  Depths that hardly any page reaches are variable.
    """
    checkpoint_root(pages.sparkSession)
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    paths = pages.groupBy("host", "path").agg(F.count("*").alias("n")).select(
        "host", "path", "n", parts.alias("parts"), F.lit("").alias("template")).checkpoint()
    sizes = paths.groupBy(F.size("parts").alias("size")).agg(F.sum("n").alias("n")).collect()
    depth = 0
    while sum(r.n for r in sizes if r["size"] > depth) >= LITERAL_PAGES:
        here = paths.withColumn("segment", F.get("parts", F.lit(depth)))
        step = F.concat("template", F.lit("/"), F.when(F.col("literal"), F.col("segment")).otherwise("*"))
        paths = here.join(literal_segments(here), ["host", "template", "segment"], "left").select(
            "host", "path", "n", "parts", F.when(F.col("segment").isNull(), F.col("template")).otherwise(step).alias("template")).checkpoint()
        depth += 1
    rest = F.repeat(F.lit("/*"), F.greatest(F.size("parts") - depth, F.lit(0)))
    whole = F.when(F.size("parts") == 0, "/").otherwise(F.concat("template", rest))
    return pages.join(paths.select("host", "path", whole.alias("template")), ["host", "path"])


def rejected_branches(templates: DataFrame) -> DataFrame:
    """Share of bad pages of every (host, template), and whether it is rejected.

    Needs host, template and bad: 1 for a page known to be bad, 0 for a good
    one, null for an unknown one.  A branch whose share is close to its
    siblings' (same host and depth) counts with them; all shares are smoothed
    towards the overall one.  A branch without known pages is never rejected.
    """
    branches = templates.groupBy("host", "template").agg(
        F.count("*").alias("n_pages"), F.count("bad").cast("double").alias("known"),
        F.coalesce(F.sum("bad"), F.lit(0)).cast("double").alias("bad"))
    depth = F.size(F.split("template", "/"))
    siblings = branches.groupBy("host", depth.alias("depth")).agg(F.sum("known").alias("all_known"), F.sum("bad").alias("all_bad"))
    overall = branches.agg(((F.sum("bad") + 1) / (F.sum("known") + 2)).alias("prior"))
    share = branches.withColumn("depth", depth).join(siblings, ["host", "depth"]).join(F.broadcast(overall))
    pooled = (F.col("all_bad") + F.col("prior")) / (F.col("all_known") + 1)
    error = F.sqrt(pooled * (1 - pooled) / F.greatest("known", F.lit(1.0)))
    # A branch that nothing is known of is not alike: the overall share speaks for it.
    alike = (F.col("known") > 0) & (F.abs(F.col("bad") / F.greatest("known", F.lit(1.0)) - pooled) <= SAME_BRANCH * error)
    smooth = lambda bad, known: (bad + PRIOR_PAGES * F.col("prior")) / (known + PRIOR_PAGES)
    return (share.withColumn("merged", alike)
            .withColumn("bad_share", F.when(alike, smooth(F.col("all_bad"), F.col("all_known")))
                        .otherwise(smooth(F.col("bad"), F.col("known"))))
            .select("host", "template", "n_pages", "merged", "bad_share",
                    ((F.col("known") > 0) & (F.col("bad_share") >= REJECT_FROM)).alias("rejected")))


def filter_urls(pages: DataFrame, url: str = "url", bad: Column | None = None, rules=RULES) -> DataFrame:
    """``pages`` with host, path, template, rule and verdict ("allow" or "block").

    ``bad`` marks pages known to be bad (1) or good (0); without it, the pages
    that a rule decides are the known ones.  Columns of these names are
    replaced.  A null URL, or one without ``://``, has an empty host and path.
    """
    added = ["host", "path", "template", "rule", "verdict"]
    host, path = host_and_path(F.col(url))
    kept = [F.col(c) for c in pages.columns if c not in added]
    known = pages.select(*kept, host.alias("host"), path.alias("path"), (bad if bad is not None else F.lit(None)).cast("int").alias("_bad"))
    known = known.withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    if bad is None:
        known = known.withColumn("_bad", (F.col("_rule.verdict") == "block").cast("int"))
    templates = path_templates(known)
    judged = rejected_branches(templates.select("host", "template", F.col("_bad").alias("bad"))).select("host", "template", "rejected")
    verdict = F.coalesce("_rule.verdict", F.when(F.col("rejected"), "block").otherwise("allow"))
    return templates.join(judged, ["host", "template"]).select(
        *kept, "host", "path", "template", F.col("_rule.rule").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return filter_urls(read_table(spark, tables_dir, "pages").select("page_id", "url")).drop("url")

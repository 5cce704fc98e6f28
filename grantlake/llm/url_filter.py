"""Allow or block pages by their urls, in DataFrame operations alone.

Explicit rules decide what they cover.  The other urls are judged by their path
template: the paths of a host form a tree, in which segments that vary become
wildcards and branches that the rules treat alike are merged.  A template is rejected
when the rules block nearly all urls of its kind that they cover.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of the ``(rule, verdict)`` pairs that fits, or null.

    A rule such as ``example.com/de/`` fits the host, its subdomains and all paths below.
    Of equally long rules the first wins.
    """
    chosen = F
    for rule, _ in sorted(rules, key=lambda pair: -len(pair[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        chosen = chosen.when(fits, F.lit(rule))
    return chosen.otherwise(F.lit(None)) if rules else F.lit(None).cast("string")


def _segments(path: Column) -> Column:
    return F.filter(F.split(path, "/"), lambda s: s != "")


def _shape(segment: Column) -> Column:
    """A segment with runs of digits as ``0`` and long hexadecimal runs as ``x``."""
    return F.regexp_replace(F.regexp_replace(segment, "(?i)[0-9a-f-]{16,}", "x"), "[0-9]+", "0")


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]], min_branch: int = 20, min_share: float = 0.01,
                prior: float = 4.0, max_purity: float = 0.9) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` of each url.

    ``rule`` is the longest fitting rule and decides ``verdict``; without one, a url is
    blocked when the ``purity`` of its template is ``max_purity`` or more: the share of blocked
    among the template's urls with a rule, drawn by ``prior`` further urls to the share of blocked
    among all urls of the host.  A path segment is kept in the template when a fitting rule names it,
    or when at least ``min_branch`` urls and ``min_share`` of its parent's have it there and the rules
    treat it unlike its siblings; all others are one wildcard per shape.  A null url, or one without ``://``, has an empty host and path and
    is allowed.  Repeated page ids keep their rows.
    """
    verdicts = dict(rules)
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    blocked = F.col("rule").isin([name for name, verdict in rules if verdict == "block"])
    urls = urls.withColumn("rule", rule).withColumn("ruled", F.col("rule").isNotNull().cast("long")) \
        .withColumn("bad", F.coalesce(blocked, F.lit(False)).cast("long"))
    # How many path segments the rule names: "example.com/de/" names one.
    urls = urls.withColumn("named", F.coalesce(F.size(_segments(F.regexp_extract("rule", r"(?s)^[^/]*(.*)", 1))), F.lit(0)))

    # One row per different path and host: urls that differ in their query meet here.
    paths = urls.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("ruled").alias("ruled"), F.sum("bad").alias("bad"),
                                                F.max("named").alias("named"))
    paths = paths.withColumn("path_key", F.xxhash64("host", "path"))
    segments = _segments(F.col("path"))
    # A node of the tree is known by the shapes above it, hashed one after the other.
    nodes = F.aggregate(
        F.transform(segments, _shape),
        F.struct(F.xxhash64("host").alias("at"), F.array().cast("array<bigint>").alias("parents")),
        lambda node, shape: F.struct(F.xxhash64(node["at"], shape).alias("at"), F.concat(node["parents"], F.array(node["at"])).alias("parents")),
        lambda node: node["parents"])
    steps = paths.select("path_key", "n", "ruled", "bad", "named", F.posexplode(F.arrays_zip(nodes.alias("parent"), segments.alias("segment"))).alias("depth", "step"))
    steps = steps.select("path_key", "n", "ruled", "bad", "depth", (F.col("depth") < F.col("named")).alias("named"), F.col("step.parent").alias("parent"), F.col("step.segment").alias("segment"))

    branches = steps.groupBy("parent", "segment").agg(F.sum("n").alias("n"), F.sum("ruled").alias("ruled"), F.sum("bad").alias("bad"),
                                                      F.max("named").alias("named"))
    parents = branches.groupBy("parent").agg(F.sum("n").alias("all_n"), F.sum("ruled").alias("all_ruled"), F.sum("bad").alias("all_bad"))
    large = F.col("n") >= min_branch
    branches = branches.where(large | F.col("named")).join(parents, "parent")
    large = large & (F.col("n") >= min_share * F.col("all_n"))
    # A branch differs when its coverage by rules, or its share of blocked urls, is more
    # than three standard errors from that of its siblings.
    unlike = _differs("ruled", "n", "all_ruled", "all_n") | _differs("bad", "ruled", "all_bad", "all_ruled")
    own = branches.where(F.col("named") | (large & unlike)).select("parent", "segment", F.lit(True).alias("own"))
    named = steps.join(own, ["parent", "segment"], "left").select(
        "path_key", F.struct("depth", F.when(F.col("own"), F.col("segment")).otherwise(
            F.concat(F.lit("*"), F.regexp_replace(_shape(F.col("segment")), "[^0x.]+", ""))).alias("name")).alias("step"))
    templates = named.groupBy("path_key").agg(F.array_sort(F.collect_list("step")).alias("steps")).select(
        "path_key", F.concat(F.lit("/"), F.array_join("steps.name", "/")).alias("template"))
    paths = paths.join(templates, "path_key", "left").withColumn("template", F.coalesce("template", F.lit("/")))

    hosts = paths.groupBy("host").agg((F.sum("bad") / F.sum("n")).alias("share"))
    judged = paths.groupBy("host", "template").agg(F.sum("ruled").alias("ruled"), F.sum("bad").alias("bad")).join(hosts, "host")
    # Without any url of its own that a rule covers, a template has no purity of its own.
    purity = F.when(F.col("ruled") > 0, (F.col("bad") + prior * F.col("share")) / (F.col("ruled") + prior)).otherwise(F.lit(0.0))
    judged = judged.select("host", "template", purity.alias("purity"))
    by_path = paths.select("host", "path", "template").join(judged, ["host", "template"])

    ruled = F.lit(None).cast("string")
    for name, verdict in verdicts.items():
        ruled = F.when(F.col("rule") == name, F.lit(verdict)).otherwise(ruled)
    by_template = F.when(F.col("purity") >= max_purity, "block").otherwise("allow")
    return urls.join(by_path, ["host", "path"]).select(
        "page_id", "host", "path", "rule", F.coalesce(ruled, by_template).alias("verdict"), "template", "purity")


def _differs(part: str, whole: str, all_part: str, all_whole: str) -> Column:
    """Whether a branch's share is unlike that of its siblings together."""
    n, others = F.col(whole), F.col(all_whole) - F.col(whole)
    pooled = F.col(all_part) / F.greatest(F.col(all_whole), F.lit(1))
    gap = F.abs(F.col(part) / F.greatest(n, F.lit(1)) - (F.col(all_part) - F.col(part)) / F.greatest(others, F.lit(1)))
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.greatest(n, F.lit(1)) + 1 / F.greatest(others, F.lit(1))))
    return (n > 0) & (others > 0) & (gap > 3 * error) & (gap > 0.1)

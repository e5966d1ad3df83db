"""Allow or block page addresses by host rules and by a tree of path templates.

Hand-written rules name a domain and the beginning of a path. Addresses that no rule fits are judged
by what the rules say about their neighbours: for each host the paths form a tree, in which variable
segments (numbers, ids, slugs) become wildcards and branches with like shares of blocked pages are
merged. A template is blocked when its smoothed share of blocked pages among the labelled ones is
high enough; templates without labels are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadcraft.llm.tables import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (ASCII letters lower-cased) and path of an address; both empty for null or without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, rules): the rules whose domain is the host or above it, longest first."""
    labels = F.split("host", r"\.", -1)
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = rules.select(F.col("domain"), F.struct((-F.length("domain") - F.length("prefix")).alias("order"), F.concat("domain", "prefix").alias("rule"),
                                                   "prefix", "verdict").alias("entry"))
    return (hosts.select("host", F.explode(domains).alias("domain")).join(named, "domain")
            .groupBy("host").agg(F.sort_array(F.collect_set("entry")).alias("rules")))


def path_templates(paths: DataFrame, most_children: int = 50, most_depth: int = 12) -> DataFrame:
    """Map each (host, shape) to its template in the host's path tree.

    ``paths`` has distinct rows of host and shape. Level by level, a node with more than
    ``most_children`` different segments below it is variable, and they become one wildcard.
    Segments beyond ``most_depth`` are one wildcard.
    """
    tree = paths.select("host", "shape", F.split("shape", "/", most_depth + 1).alias("segments"), F.lit("").alias("template"))
    depth = min(most_depth, tree.agg(F.max(F.size("segments"))).first()[0] or 0)
    for level in range(1, depth):
        segment = F.get("segments", F.lit(level))
        branches = tree.where(segment.isNotNull()).select("host", "template", segment.alias("segment")).distinct()
        variable = branches.groupBy("host", "template").count().where(F.col("count") > most_children).withColumn("variable", F.lit("*"))
        tree = stored(tree.join(variable, ["host", "template"], "left").select(
            "host", "shape", "segments", F.when(segment.isNull(), F.col("template")).otherwise(
                F.concat("template", F.lit("/"), F.coalesce("variable", segment))).alias("template")), "path-tree")
    return tree.select("host", "shape", "template")


def judged_templates(labelled: DataFrame, least_share: float = 0.8, smoothing: float = 5.0, least_labels: int = 10, spread: float = 2.0) -> DataFrame:
    """(host, template, blocked share after smoothing, verdict) from (host, template, labels, blocked).

    Sibling branches with at least ``least_labels`` labels whose share lies within ``spread``
    standard errors of the siblings' common share are merged and judged as one. A branch without
    labels is never merged: nothing shows that it is like the others.
    """
    siblings = Window.partitionBy("host", F.regexp_replace("template", "/[^/]*$", ""))
    known = F.col("labels") >= least_labels
    common = F.sum(F.when(known, F.col("blocked"))).over(siblings) / F.sum(F.when(known, F.col("labels"))).over(siblings)
    error = F.sqrt(common * (1 - common) / F.greatest("labels", F.lit(1)))
    like = labelled.withColumn("like", F.coalesce(known & (F.abs(F.col("blocked") / F.col("labels") - common) <= spread * error + 1e-9), F.lit(False)))
    pooled = {c: F.when(F.col("like"), F.sum(F.when(F.col("like"), F.col(c))).over(siblings)).otherwise(F.col(c)) for c in ("labels", "blocked")}
    purity = pooled["blocked"] / (pooled["labels"] + smoothing)
    return like.select("host", "template", purity.alias("purity")).withColumn("verdict", F.when(F.col("purity") >= least_share, "block").otherwise("allow"))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", least_share: float = 0.8) -> DataFrame:
    """One row per row of ``pages``: key, host, path, rule, verdict.

    ``rules`` has (domain, prefix, verdict); a rule fits its domain and all subdomains where the path
    begins with the prefix, and the longest fitting one decides. ``rule`` is null where none fits and
    the path template decides. An address without a host fits no rule and is allowed.
    """
    host, path = host_and_path(F.col(url))
    shape = F.regexp_replace(F.regexp_replace("path", "[0-9a-fA-F-]{16,}", "#"), "[0-9]+", "#")
    rows = pages.select(F.col(key).alias("id"), host.alias("host"), path.alias("path"))
    # A table of hosts, stored so that a host with very many pages joins by broadcast or by split partitions.
    by_host = stored(_rules_by_host(rows.select("host").distinct(), rules), "host-rules")
    fitting = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["prefix"])), F.lit(0))
    ruled = stored(rows.join(by_host, "host", "left").select("id", "host", "path", shape.alias("shape"), fitting.alias("entry"))
                   .select("id", "host", "path", "shape", F.col("entry.rule").alias("rule"), F.col("entry.verdict").alias("ruled")), "ruled-urls")
    shapes = stored(ruled.groupBy("host", "shape").agg(F.count("ruled").alias("labels"), F.count_if(F.col("ruled") == "block").alias("blocked")), "url-shapes")
    templates = path_templates(shapes.select("host", "shape"))
    counts = shapes.join(templates, ["host", "shape"]).groupBy("host", "template").agg(F.sum("labels").alias("labels"), F.sum("blocked").alias("blocked"))
    verdicts = stored(templates.join(judged_templates(counts, least_share), ["host", "template"]).select("host", "shape", "verdict"), "url-verdicts")
    return ruled.join(verdicts, ["host", "shape"], "left").select(
        F.col("id").alias(key), "host", "path", "rule", F.coalesce("ruled", "verdict", F.lit("allow")).alias("verdict"))

"""Judge urls by rules, and by path templates learned from the urls that the rules cover.

Per host, paths form a tree of segments. Numbers, hashes and segments that are
one of many under their parent become wildcards, which leaves templates. A
template is labelled by the rules' verdicts on its urls; templates under one
parent whose block rates do not differ significantly are merged, and one without
labels takes the rate of all templates under its parent. A url without a
rule is blocked if its template's smoothed share of blocked urls is high enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlens.llm.tables import saved

# Host and path prefix, with the verdict for the host and its subdomains.
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))
# A segment is variable if its parent has this many children and it has a smaller share of the parent's urls.
MANY_CHILDREN = 20
SIGNIFICANT = 1.96
PRIOR_URLS = 10
BLOCK_SHARE = 0.8


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host, and path without query and fragment; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as ``rule, verdict``; null if none does."""
    def fits(rule_host: str, rule_path: str) -> Column:
        return ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)

    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    return F.coalesce(*[F.when(fits(h, p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for h, p, v in ordered])


def _segments(path: Column) -> Column:
    """The segments of a path, with numbers and hashes as wildcards."""
    named = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(named, lambda s: F.regexp_replace(
        F.regexp_replace(s, r"^(?=[0-9a-f-]*[0-9])[0-9a-f-]{12,}(?=$|\.)", "{hash}"), r"^[0-9]+(?=$|\.)", "{number}"))


def _templates(shapes: DataFrame) -> DataFrame:
    """``shapes`` (``host, segments, n, ...``) with ``parent`` and ``template``, its segments generalised level by level.

    A branch of fewer than ``MANY_CHILDREN`` different paths can get no wildcard
    further down, so it is finished at once: a few very deep urls cost no further levels.
    """
    start = shapes.select("*", F.lit("").alias("parent"), F.lit("").alias("template"))
    done, unfinished, level = start.where(F.size("segments") == 0), start.where(F.size("segments") > 0), 0
    while not unfinished.isEmpty():
        tree = unfinished.withColumn("rest", F.slice("segments", level + 1, F.size("segments"))).withColumn("segment", F.get("rest", F.lit(0)))
        children = tree.groupBy("host", "template", "segment").agg(
            F.sum("n").alias("urls"), F.count_distinct(F.xxhash64("rest")).alias("paths"))
        whole = children.groupBy("host", "template").agg(
            F.count("*").alias("siblings"), F.sum("urls").alias("all"), (F.sum("paths") < MANY_CHILDREN).alias("few"))
        fixed = children.join(whole, ["host", "template"]).where(
            (F.col("siblings") < MANY_CHILDREN) | (F.col("urls") * MANY_CHILDREN >= F.col("all"))).select("host", "template", "segment", "few")
        named = F.when(F.col("few"), F.col("rest")).otherwise(F.array(F.when(F.col("few").isNull(), "*").otherwise(F.col("segment"))))
        tree = saved(tree.join(fixed, ["host", "template", "segment"], "left").withColumn("named", named).select(
            *shapes.columns, F.concat_ws("/", "template", F.slice("named", 1, F.size("named") - 1)).alias("parent"),
            F.concat_ws("/", "template", "named").alias("template"),
            (F.coalesce("few", F.lit(False)) | (F.size("segments") == level + 1)).alias("finished")), "templates")
        done = done.unionByName(tree.where("finished").drop("finished"))
        unfinished, level = tree.where("NOT finished").drop("finished"), level + 1
    return done


def template_verdicts(shapes: DataFrame) -> DataFrame:
    """``host, segments, template, blocked_share`` from ``host, segments, n, labelled, blocked``."""
    tree = _templates(shapes)
    leaves = tree.groupBy("host", "parent", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    pooled = leaves.groupBy("host", "parent").agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    rate = F.col("all_blocked") / F.greatest("all_labelled", F.lit(1))
    own = F.col("blocked") / F.greatest("labelled", F.lit(1))
    error = F.sqrt(rate * (1 - rate) / F.greatest("labelled", F.lit(1)))
    marked = leaves.join(pooled, ["host", "parent"]).withColumn("similar", F.abs(own - rate) <= SIGNIFICANT * error)
    merged = marked.groupBy("host", "parent", F.when(F.col("similar"), "").otherwise(F.col("template")).alias("branch")).agg(
        F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    # Few labels pull a branch to an even share, which never blocks.
    def share(blocked: str, labelled: str) -> Column:
        return (F.col(blocked) + PRIOR_URLS / 2) / (F.col(labelled) + PRIOR_URLS)

    inherited = F.when(F.col("labelled") == 0, share("all_blocked", "all_labelled")).alias("inherited")
    branches = marked.select("host", "parent", "template", inherited, F.when(F.col("similar"), "").otherwise(F.col("template")).alias("branch"))
    judged = branches.join(merged, ["host", "parent", "branch"]).select("host", "template", "parent",
                                                                        F.coalesce("inherited", share("blocked", "labelled")).alias("blocked_share"))
    return tree.join(judged, ["host", "parent", "template"]).select("host", "segments", "template", "blocked_share")


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, template`` for every row of ``pages`` (``page_id``, ``url``).

    A null url, or one without ``://``, has an empty host and path, fits no rule
    and is allowed, as is any url without a rule if no template under its parent has labelled urls.
    """
    host, path = url_parts(F.col("url"))
    parted = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = saved(parted.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
                  .withColumn("segments", _segments(F.col("path"))), "urls")
    shapes = ruled.groupBy("host", "segments").agg(
        F.count("*").alias("n"), F.count("match").alias("labelled"), F.count_if(F.col("match.verdict") == "block").alias("blocked"))
    verdicts = template_verdicts(saved(shapes, "shapes"))
    learned = F.when(F.col("blocked_share") >= BLOCK_SHARE, "block").otherwise("allow")
    return ruled.join(verdicts, ["host", "segments"], "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"), F.coalesce("match.verdict", learned).alias("verdict"), "template")

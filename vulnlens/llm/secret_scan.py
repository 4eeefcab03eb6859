"""Find secrets in texts and tell live-looking ones from widely copied examples.

Three patterns find assigned secrets, access keys and long hexadecimal strings.
A fourth finds long tokens of mixed characters, which only count if they look
owned: the hashes of all candidates are counted over the distinct repositories
and owners that hold them, and a value that several owners share, or that is
copied through many repositories, is an example.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlens.llm.tables import saved

# Kind, pattern, the group that is the secret, and its least length.
KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("mixed", r"(?<![A-Za-z0-9+/_=-])(?=[^\x20\x09-\x0D]{0,200}[0-9])[A-Za-z0-9+/_=-]{24,}", 0, 24),
)
BASE_KINDS = 3
# A value that this many owners hold, or this many repositories, is an example.
EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 5


def _spans(text: Column, number: int) -> Column:
    """``start, kind, end, value`` of one kind's matches, in code points, leftmost first and not overlapping.

    The text between the matches gives their places.
    """
    _, pattern, group, least = KINDS[number]
    found = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["before"])
        end = start + F.coalesce(F.length(x["all"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(x["value"]) >= least, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(found, begin, step, lambda state: state["spans"])).otherwise(none)


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(k[0]) for k in KINDS])
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its secrets' counts and spans.

    Columns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live,
    n_examples``. ``base_sha256`` digests the spans of the first three kinds,
    ``spans`` lists all, as ``kind:start:end`` by start. A null text has none; a
    null owner counts as one owner.
    """
    text = F.coalesce("text", F.lit(""))
    mixed = F.filter(F.col("mixed"), lambda m: m["value"].rlike("[a-z]") & m["value"].rlike("[A-Z]")
                     & ~F.exists(F.col("base"), lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    found = docs.select(
        "doc_id", owner.alias("owner"), repository.alias("repository"), F.monotonically_increasing_id().alias("row"),
        F.concat(*[_spans(text, k) for k in range(BASE_KINDS)]).alias("base"), _spans(text, BASE_KINDS).alias("mixed"))
    found = saved(found.withColumn("spans", F.concat("base", mixed)).drop("mixed"), "secrets")
    candidates = found.where(F.size("spans") > 0).select("row", "owner", "repository", F.explode("spans").alias("span")).withColumn(
        "secret", F.sha2("span.value", 256))
    holders = candidates.groupBy("secret", "owner", "repository").agg(F.count("*").alias("times"))
    owners = holders.groupBy("secret", "owner").agg(F.count("*").alias("repositories"))
    spread = owners.groupBy("secret").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    judged = candidates.join(spread, "secret").withColumn(
        "live", (F.col("owners") < EXAMPLE_OWNERS) & (F.col("repositories") < EXAMPLE_REPOSITORIES))
    by_row = judged.groupBy("row").agg(
        F.collect_list(F.when(F.col("live") | (F.col("span.kind") < BASE_KINDS), F.col("span"))).alias("shown"),
        F.count_if("live").alias("n_live"), F.count_if(~F.col("live")).alias("n_examples"))

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind][0]}")

    none = F.lit(0).cast("long")
    return found.join(by_row, "row", "left").select(
        "doc_id", *[count(k) for k in range(BASE_KINDS)], F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
        F.coalesce(_joined(F.col("shown")), F.lit("")).alias("spans"),
        F.coalesce("n_live", none).alias("n_live"), F.coalesce("n_examples", none).alias("n_examples"))

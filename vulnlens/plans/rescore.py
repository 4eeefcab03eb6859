"""Build the full report: reconcile, count signals, build temporal vectors, rescore.

One shuffle on the CVE id reconciles all sources, and the rules are narrow
projections. Scoring works on the distinct vectors, which are found without
reading catalog texts. Views that show no such text start from ``SCORED_COLUMNS`` only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlens.functions import cvss
from vulnlens.operators import catalog, rules
from vulnlens.operators import mitre as mitre_ops
from vulnlens.operators import nvd as nvd_ops
from vulnlens.policy import DEFAULT_POLICY, Policy
from vulnlens.session import run_folder

TRIAGE_COLUMNS = (
    "CVE_ID", "base_severity", "base_score", "temporal_severity", "temporal_score", "exploit_maturity",
    "temporal_vector", "KEV", "Ransomware_Affiliation", "EPSS_Above_Threshold", "ExploitDB",
    "Metasploit_Module", "POC_In_Github", "Google_Project_Zero", "Nuclei", "Vulncheck_KEV", "PacketStorm",
    "Sum_of_Flagging_Sources", "EPSS", "EPSS_Percentile", "cvss_version_used", "cvss_report_confidence",
    "cvss_has_reference", "NVD_Description", "Mitre_Description",
)

FULL_COLUMNS = (
    ("CVE_ID", "CVE_TrueUp_Missing")
    + tuple(nvd_ops.FLAT_COLUMNS[1:])
    + tuple(mitre_ops.FLAT_COLUMNS[1:])
    + ("KEV", "Ransomware_Affiliation", "ExploitDB", "Metasploit_Module", "POC_In_Github", "Nuclei",
       "EPSS", "EPSS_Percentile", "EPSS_Above_Threshold", "Google_Project_Zero", "Vulncheck_KEV",
       "cvss_vector_used", "cvss_version_used", "cvss_report_confidence", "cvss_has_reference",
       "Sum_of_Flagging_Sources", "exploit_maturity", "temporal_vector", "base_score", "base_severity",
       "temporal_score", "temporal_severity")
)


# What scoring reads, with the id.
SCORED_COLUMNS = ("CVE_ID", "stripped_vector", "temporal_vector", "cvss_version_used")


def apply_rules(enriched: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """effective_cvss, count_flagging_sources and the temporal rules, in that order."""
    df = rules.effective_cvss(enriched, policy)
    df = rules.count_flagging_sources(df, policy)
    return rules.temporal_rules(df, policy)


def scored_vectors(df: DataFrame) -> DataFrame:
    """Each distinct (vector, version) pair of the stripped and temporal vectors, with its base and temporal score.

    The scoring work grows with the number of distinct vectors rather than
    CVEs, and the scoring stage reads the same two-column input in every plan,
    so its generated code is compiled once per executor JVM.
    """
    vectors = df.select(F.explode(F.array("stripped_vector", "temporal_vector")).alias("vector"), F.col("cvss_version_used").alias("version"))
    pairs = vectors.where(F.col("vector").isNotNull() & F.col("version").isNotNull()).distinct()
    return cvss.with_both_scores(pairs, "vector", "version")


def with_scores(df: DataFrame, scored: DataFrame) -> DataFrame:
    """Base score of the stripped vector and temporal score of the temporal vector, from ``scored_vectors``.

    As coded, the base score was taken of the vector after the character edit,
    which is exactly ``stripped_vector`` in that mode.
    """
    base = scored.select(
        F.col("vector").alias("__bv"), F.col("version").alias("__bver"), "base_score", "base_severity")
    temporal = scored.select(
        F.col("vector").alias("__tv"), F.col("version").alias("__tver"), "temporal_score", "temporal_severity")
    out = df.join(base, (F.col("stripped_vector") == F.col("__bv")) & (F.col("cvss_version_used") == F.col("__bver")), "left")
    out = out.join(temporal, (F.col("temporal_vector") == F.col("__tv")) & (F.col("cvss_version_used") == F.col("__tver")), "left")
    return out.drop("__bv", "__bver", "__tv", "__tver")


def score(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``df`` with its vectors scored; reads it twice."""
    return with_scores(df, scored_vectors(df))


def score_report(enriched: DataFrame, narrow: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The enriched catalog with rule outputs and scores, one row per CVE id.

    ``narrow`` has the same rows with only the columns that the rules read. The
    vectors are scored from it and written first, so the catalog texts are
    neither stored before scoring nor read for it, and the size of the written
    scores tells Spark whether to broadcast them.
    """
    spark = enriched.sparkSession
    scored = scored_vectors(apply_rules(narrow, policy))
    folder = run_folder(spark, "scores")
    scored.write.parquet(folder)
    return with_scores(apply_rules(enriched, policy), spark.read.schema(scored.schema).parquet(folder))


def triage_view(report: DataFrame) -> DataFrame:
    """The 25 triage columns; the packet-storm flag is renamed PacketStorm."""
    return report.withColumnRenamed("Mitre_PacketStorm", "PacketStorm").select(*TRIAGE_COLUMNS)


def severity_counts(report: DataFrame) -> DataFrame:
    """Rows per (kind, severity): kind base and temporal; NULL is its own group."""
    stacked = report.select(
        F.explode(F.array(
            F.struct(F.lit("base").alias("kind"), F.col("base_severity").alias("severity")),
            F.struct(F.lit("temporal").alias("kind"), F.col("temporal_severity").alias("severity")),
        )).alias("s")
    ).select("s.*")
    return stacked.groupBy("kind", "severity").agg(F.count(F.lit(1)).alias("rows"))


def severity_shift(report: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per severity: rows before (base) and after (temporal) and the percent change."""
    stacked = report.select(
        *by,
        F.explode(F.array(
            F.struct(F.col("base_severity").alias("severity"), F.lit(1).alias("b"), F.lit(0).alias("a")),
            F.struct(F.col("temporal_severity").alias("severity"), F.lit(0).alias("b"), F.lit(1).alias("a")),
        )).alias("s"),
    ).select(*by, "s.*")
    counted = stacked.groupBy(*by, "severity").agg(
        F.sum("b").cast("bigint").alias("before"), F.sum("a").cast("bigint").alias("after")
    )
    pct = F.when(F.col("before") == 0, F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * (F.col("after") - F.col("before")) / F.col("before")
    )
    return counted.withColumn("pct_change", pct)


def cve_year() -> "F.Column":
    """The four digits after 'CVE-' when CVE_ID is CVE-<4 digits>-<digits>; else NULL."""
    return F.when(
        F.col("CVE_ID").rlike(r"^CVE-[0-9]{4}-[0-9]+$"), F.substring("CVE_ID", 5, 4).cast("int")
    )

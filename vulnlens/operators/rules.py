"""Temporal rescoring rules: effective vector, signal count, E, RL, RC and the vector.

Every rule is a narrow projection over the enriched catalog (one row per
CVE id with NVD_*, Mitre_* and feed columns); none shuffles. ``Policy``
selects the documented intent or the historical behaviour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlens.policy import DEFAULT_POLICY, PENDING_STATUSES, Policy

# Catalog columns that the rules read.
NVD_INPUTS = ("NVD_vectorString", "NVD_version", "NVD_Vulnerability_Status", "NVD_Patch", "NVD_has_reference")
MITRE_INPUTS = ("Mitre_vectorString", "Mitre_version", "Mitre_Report_State", "Mitre_References", "Mitre_PacketStorm")

V2_TEXT = ("2", "2.0")
V3_TEXT = ("3", "3.0", "3.1")
V4_TEXT = ("4", "4.0")


def effective_cvss(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add cvss_vector_used, cvss_version_used, cvss_report_confidence, cvss_has_reference.

    NVD first, MITRE second, column by column. The reference evidence is
    NVD's flag where NVD has the id, else whether MITRE lists a URL. As
    coded, any catalog row counted as having a reference.
    """
    if policy.as_coded:
        has_ref = F.when(F.col("has_nvd") | F.col("has_mitre"), F.lit(True))
    else:
        has_ref = (
            F.when(F.col("has_nvd"), F.col("NVD_has_reference"))
            .when(F.col("has_mitre"), F.col("Mitre_References") != "")
        )
    return df.withColumns({
        "cvss_vector_used": F.coalesce("NVD_vectorString", "Mitre_vectorString"),
        "cvss_version_used": F.coalesce("NVD_version", "Mitre_version"),
        "cvss_report_confidence": F.coalesce("NVD_Vulnerability_Status", "Mitre_Report_State"),
        "cvss_has_reference": has_ref,
    })


def count_flagging_sources(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each signal as 0/1 (1 when it equals 1 or true) and their sum."""
    flags = {
        name: F.when(F.col(name).cast("int") == 1, F.lit(1)).otherwise(F.lit(0))
        for name in policy.signals
    }
    df = df.withColumns(flags)
    total = F.lit(0)
    for name in policy.signals:
        total = total + F.col(name)
    return df.withColumn("Sum_of_Flagging_Sources", total.cast("int"))


def strip_temporal_metrics(vector: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Remove E, RL and RC tokens (by metric name); keep every other token and the prefix.

    As coded, the characters 'E:' were deleted wherever they occurred.
    """
    if policy.as_coded:
        return F.replace(vector, F.lit("E:"), F.lit(""))
    return F.array_join(
        F.filter(F.split(vector, "/"), lambda t: ~F.substring_index(t, ":", 1).isin("E", "RL", "RC")), "/"
    )


def _version_in(texts: tuple[str, ...]) -> Column:
    return F.col("cvss_version_used").isin(*texts)


def exploit_maturity_token(n: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """v2 and v3 E token from the signal count; NULL for other versions."""
    def level(poc: str) -> Column:
        return (
            F.when(n == 0, "E:U")
            .when(n <= policy.v3_poc_max, f"E:{poc}")
            .when(n <= policy.v3_functional_max, "E:F")
            .otherwise("E:H")
        )
    return F.when(_version_in(V2_TEXT), level("POC")).when(_version_in(V3_TEXT), level("P"))


def exploit_maturity_v4_token(n: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """v4 E token: U for 0 signals, P up to the v4 cut-off, A above."""
    return F.when(
        _version_in(V4_TEXT),
        F.when(n == 0, "E:U").when(n <= policy.v4_poc_max, "E:P").otherwise("E:A"),
    )


def remediation_level_token(policy: Policy = DEFAULT_POLICY) -> Column:
    """v2 OF/TF/U and v3 O/T/U from the patch tag and reference evidence.

    As coded, the patch flag was text and never matched, so no official fix.
    """
    patch = F.lit(False) if policy.as_coded else F.coalesce(F.col("NVD_Patch"), F.lit(False))
    ref = F.coalesce(F.col("cvss_has_reference"), F.lit(False))

    def level(official: str, temporary: str) -> Column:
        return F.when(patch, official).when(ref, temporary).otherwise("RL:U")

    return F.when(_version_in(V2_TEXT), level("RL:OF", "RL:TF")).when(_version_in(V3_TEXT), level("RL:O", "RL:T"))


def report_confidence_token(policy: Policy = DEFAULT_POLICY) -> Column:
    """v2 UC/UR/C and v3 U/R/C from the catalogs' status.

    Rejected when either catalog says so (trimmed, any case); as coded, only
    the exact text REJECTED of the chosen status counted.
    """
    if policy.as_coded:
        rejected = F.coalesce(F.col("cvss_report_confidence") == "REJECTED", F.lit(False))
    else:
        rejected = F.coalesce(F.upper(F.trim(F.col("NVD_Vulnerability_Status"))) == "REJECTED", F.lit(False)) | (
            F.coalesce(F.upper(F.trim(F.col("Mitre_Report_State"))) == "REJECTED", F.lit(False))
        )
    pending = F.coalesce(F.col("cvss_report_confidence").isin(*PENDING_STATUSES), F.lit(False))

    def level(rej: str, pend: str) -> Column:
        return F.when(rejected, rej).when(pending, pend).otherwise("RC:C")

    return F.when(_version_in(V2_TEXT), level("RC:UC", "RC:UR")).when(_version_in(V3_TEXT), level("RC:U", "RC:R"))


def temporal_rules(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add stripped_vector, E, E_v4, RL, RC, exploit_maturity (the suffix) and temporal_vector."""
    n = F.col("Sum_of_Flagging_Sources")
    df = df.withColumns({
        "stripped_vector": strip_temporal_metrics(F.col("cvss_vector_used"), policy),
        "E": exploit_maturity_token(n, policy),
        "E_v4": exploit_maturity_v4_token(n, policy),
        "RL": remediation_level_token(policy),
        "RC": report_confidence_token(policy),
    })
    suffix = (
        F.when(_version_in(V2_TEXT + V3_TEXT), F.concat_ws("/", "E", "RL", "RC"))
        .when(_version_in(V4_TEXT), F.col("E_v4"))
        .otherwise(F.lit(""))
    )
    df = df.withColumn("exploit_maturity", suffix)
    return df.withColumn("temporal_vector", F.concat(F.col("stripped_vector"), F.lit("/"), F.col("exploit_maturity")))


def legacy_policy(df: DataFrame) -> DataFrame:
    """The earlier weighted exploit-maturity rule: legacy_level and legacy_E.

    n counts KEV, Nuclei, POC_In_Github and ExploitDB. Indicators: n >= 2,
    Metasploit, ransomware. Two or more give High, one Functional; with none,
    n = 1 gives PoC and n = 0 Unproven.
    """
    def one(name: str) -> Column:
        return F.when(F.col(name).cast("int") == 1, 1).otherwise(0)

    n = one("KEV") + one("Nuclei") + one("POC_In_Github") + one("ExploitDB")
    indicators = F.when(n >= 2, 1).otherwise(0) + one("Metasploit_Module") + one("Ransomware_Affiliation")
    level = (
        F.when(indicators >= 2, "High")
        .when(indicators == 1, "Functional")
        .when(n == 1, "PoC")
        .otherwise("Unproven")
    )
    df = df.withColumn("legacy_level", level)
    lv = F.col("legacy_level")
    v2 = F.when(lv == "High", "E:H").when(lv == "Functional", "E:F").when(lv == "PoC", "E:POC").otherwise("E:U")
    v3 = F.when(lv == "High", "E:H").when(lv == "Functional", "E:F").when(lv == "PoC", "E:P").otherwise("E:U")
    v4 = F.when(lv.isin("High", "Functional"), "E:A").when(lv == "PoC", "E:P").otherwise("E:U")
    return df.withColumn(
        "legacy_E",
        F.when(_version_in(V2_TEXT), v2).when(_version_in(V3_TEXT), v3).when(_version_in(V4_TEXT), v4),
    )

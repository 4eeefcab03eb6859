"""Reconcile the NVD and MITRE catalogs and attach the exploit feeds.

Nine full outer joins on the CVE id would shuffle every side again and again.
Here every side is reduced to rows keyed by ``CVE_ID``, stacked with ``unionByName``
and reduced by one ``groupBy``: a single shuffle whose partial aggregation
also removes repeated feed rows before they move. Payload columns travel as
structs and are picked with ``max_by``/``min_by``, so each side contributes
exactly its own row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlens.operators import mitre as mitre_ops
from vulnlens.operators import nvd as nvd_ops
from vulnlens.policy import DEFAULT_POLICY, Policy
from vulnlens.session import materialize
from vulnlens.sources import feeds as feed_src

FLAG_COLUMNS = (
    "KEV", "Ransomware_Affiliation", "ExploitDB", "Metasploit_Module", "POC_In_Github",
    "Google_Project_Zero", "Nuclei", "Vulncheck_KEV",
)
NVD_PAYLOAD = tuple(nvd_ops.FLAT_COLUMNS[1:])
MITRE_PAYLOAD = tuple(mitre_ops.FLAT_COLUMNS[1:])


def nvd_side(snapshot: DataFrame) -> DataFrame:
    """NVD snapshot rows keyed by CVE_ID with a struct of those payload columns that they have."""
    return snapshot.select(
        F.col("NVD_CVE_ID").alias("CVE_ID"),
        F.col("landing_id").alias("__nvd_landing"),
        F.struct(*[c for c in NVD_PAYLOAD if c in snapshot.columns]).alias("__nvd"),
    )


def mitre_side(flat: DataFrame) -> DataFrame:
    """Flattened MITRE rows keyed by CVE_ID with their path and a struct of those payload columns that they have."""
    return flat.select(
        F.col("Mitre_CVE_ID").alias("CVE_ID"),
        F.col("path").alias("__mitre_path"),
        F.struct(*[c for c in MITRE_PAYLOAD if c in flat.columns]).alias("__mitre"),
    )


def reconcile(sides: list[DataFrame], with_feeds: bool, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Reduce the stacked sides to one row per CVE_ID.

    The NVD row is the only one per id; of several MITRE rows the one whose
    path sorts first is kept. Feed flags are 1 when any feed row names the
    id, NULL otherwise; EPSS comes from the row with the greatest value.
    """
    stacked = sides[0]
    for side in sides[1:]:
        stacked = stacked.unionByName(side, allowMissingColumns=True)
    if with_feeds:
        wanted = {c: "int" for c in FLAG_COLUMNS} | {"EPSS": "double", "__epss_percentile": "double"}
        missing = {c: F.lit(None).cast(t) for c, t in wanted.items() if c not in stacked.columns}
        stacked = stacked.withColumns(missing) if missing else stacked
    aggs = [
        F.max_by("__nvd", "__nvd_landing").alias("__nvd"),
        F.max("__nvd_landing").alias("nvd_landing_id"),
        F.min_by("__mitre", "__mitre_path").alias("__mitre"),
        F.min("__mitre_path").alias("mitre_path"),
        F.count("__mitre_path").alias("mitre_copies"),
    ]
    if with_feeds:
        aggs += [F.max(c).alias(c) for c in FLAG_COLUMNS]
        aggs += [F.max("EPSS").alias("EPSS"), F.max_by("__epss_percentile", "EPSS").alias("__epss_percentile")]
    grouped = stacked.groupBy("CVE_ID").agg(*aggs)
    has_nvd = F.col("nvd_landing_id").isNotNull()
    has_mitre = F.col("mitre_path").isNotNull()
    out = grouped.select(
        "CVE_ID",
        F.when(has_nvd & ~has_mitre, "MITRE").when(~has_nvd & has_mitre, "NVD").when(has_nvd & has_mitre, "")
        .alias("CVE_TrueUp_Missing"),
        has_nvd.alias("has_nvd"),
        has_mitre.alias("has_mitre"),
        "nvd_landing_id",
        "mitre_path",
        "mitre_copies",
        "__nvd.*",
        "__mitre.*",
        *([*FLAG_COLUMNS, "EPSS", "__epss_percentile"] if with_feeds else []),
    )
    if with_feeds:
        out = out.withColumns({
            "EPSS_Percentile": feed_src.percent_text(F.col("__epss_percentile")),
            "EPSS_Above_Threshold": feed_src.above_threshold(F.col("EPSS"), policy),
        }).drop("__epss_percentile")
    return out


def catalog_reconcile(snapshot: DataFrame, mitre_flat: DataFrame) -> DataFrame:
    """One row per CVE id of either catalog, labelled with the catalog that lacks it."""
    return reconcile([nvd_side(snapshot), mitre_side(mitre_flat)], with_feeds=False)


def enrich_with_feeds(snapshot: DataFrame, mitre_flat: DataFrame, feed_rows: DataFrame,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The reconciled catalog with every feed's signals, one row per id of any side.

    ``feed_rows`` are the unreduced rows of ``feeds.signal_rows``; ids known
    only to feeds get NULL catalog columns and NULL CVE_TrueUp_Missing.
    """
    return reconcile([nvd_side(snapshot), mitre_side(mitre_flat), feed_rows], with_feeds=True, policy=policy)


def catalog_outer_join(snapshot: DataFrame, mitre_flat: DataFrame) -> DataFrame:
    """Full outer equi-join on the CVE id keeping every row of both sides (pairs).

    Expressed as a left outer join of the MITRE rows onto the one-row-per-id
    snapshot plus the snapshot ids MITRE lacks, so that a hot MITRE key can
    be split by adaptive skew handling (a full outer join cannot be). Both
    joins read the narrow sides from a written copy: each source is scanned once.
    """
    nvd = materialize(snapshot.select(F.col("NVD_CVE_ID").alias("__nvd_id"), F.col("landing_id").alias("nvd_landing_id")))
    mitre = materialize(mitre_flat.select(F.col("Mitre_CVE_ID").alias("__mitre_id"), F.col("path").alias("mitre_path")))
    matched = mitre.join(nvd, F.col("__mitre_id") == F.col("__nvd_id"), "left").select(
        F.coalesce("__nvd_id", "__mitre_id").alias("CVE_ID"), "nvd_landing_id", "mitre_path"
    )
    mitre_ids = mitre.select(F.col("__mitre_id")).distinct()
    nvd_only = nvd.join(mitre_ids, F.col("__nvd_id") == F.col("__mitre_id"), "left_anti").select(
        F.col("__nvd_id").alias("CVE_ID"), "nvd_landing_id", F.lit(None).cast("string").alias("mitre_path")
    )
    return matched.unionByName(nvd_only)

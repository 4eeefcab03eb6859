"""Products named by the configuration trees of catalog records, and the versions that they affect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Version bounds of a match: field, and whether a version equal to the bound lies inside.
BOUNDS = {"versionStartIncluding": True, "versionStartExcluding": False, "versionEndIncluding": True, "versionEndExcluding": False}

_MATCH = ", ".join(["vulnerable:boolean", "criteria:string", *(f"{name}:string" for name in BOUNDS)])
_TREE = f"array<struct<nodes:array<struct<cpeMatch:array<struct<{_MATCH}>>>>>>"

DOTTED_NUMBER = r"^[0-9]+(\.[0-9]+)*$"


def vulnerable_products(snapshot: DataFrame) -> DataFrame:
    """One row per vulnerable match of the snapshot's configurations: ``CVE_ID, vendor, product, version`` and its bounds.

    Fields of the criteria are separated by colons; a colon after a backslash
    belongs to its field. ``version`` is NULL if the criteria end before it.
    Configurations that are NULL or not a complete JSON list, and criteria
    with fewer than five fields, give no row.
    """
    tree = F.when(F.json_array_length("NVD_CPEs").isNotNull(), F.from_json("NVD_CPEs", _TREE))
    nodes = snapshot.select(F.col("NVD_CVE_ID").alias("CVE_ID"), F.explode(tree).alias("item")).select("CVE_ID", F.explode("item.nodes").alias("node"))
    matches = nodes.select("CVE_ID", F.inline("node.cpeMatch")).where("vulnerable")
    fields = F.split("criteria", r"(?<!\\):")
    return matches.where(F.size(fields) >= 5).select(
        "CVE_ID", F.get(fields, 3).alias("vendor"), F.get(fields, 4).alias("product"), F.get(fields, 5).alias("version"), *BOUNDS)


def version_key(version: Column) -> Column:
    """A dotted number as a value that compares part by part; NULL for any other text.

    Each part is its number of digits and the digits, so parts of any length
    compare as numbers. Missing parts count as 0.
    """
    short = F.regexp_replace(version, r"(\.0+)+$", "")
    digits = F.transform(F.split(short, r"\."), lambda part: F.regexp_replace(part, "^0+", ""))
    return F.when(version.rlike(DOTTED_NUMBER), F.transform(digits, lambda d: F.struct(F.length(d).alias("n"), d.alias("digits"))))


def in_bounds(key: Column) -> Column:
    """Whether a version's key lies within all bounds of a match; a bound that is no dotted number excludes every version."""
    inside = F.lit(True)
    for name, including in BOUNDS.items():
        bound = version_key(F.col(name))
        lower, upper = (bound, key) if "Start" in name else (key, bound)
        inside &= F.col(name).isNull() | F.coalesce(lower <= upper if including else lower < upper, F.lit(False))
    return inside


def installed_versions(records: DataFrame) -> DataFrame:
    """Each distinct ``vendor, product, version`` with a dotted version that accepted catalog records name as text."""
    affected = F.from_json("text", "containers struct<cna:struct<affected:array<struct<"
                                   "vendor:variant, product:variant, versions:array<struct<version:variant>>>>>>")
    items = records.select(F.inline(affected["containers"]["cna"]["affected"])).select("vendor", "product", F.inline("versions"))
    names = ("vendor", "product", "version")
    texts = items.where(" AND ".join(f"schema_of_variant({name}) = 'STRING'" for name in names))
    return texts.select(*[F.variant_get(name, "$", "string").alias(name) for name in names]).where(F.col("version").rlike(DOTTED_NUMBER)).distinct()

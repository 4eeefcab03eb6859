"""MITRE CVE record operators: accept, validate and flatten record files.

Input is the file table of a CVE record repository checkout
(``schemas.MITRE_FILES``: path, content bytes, modified time). Records are
decoded and parsed with native expressions; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlens import schemas
from vulnlens.functions.cvss import q

# A record file lies under a four-digit year folder directly below the root,
# at any depth, and ends in .json.
def record_path_pattern(root: str = "cves") -> str:
    return "^" + root.rstrip("/") + "/[0-9]{4}/(.+/)?[^/]+\\.json$"


def text() -> Column:
    """File bytes as text (undecoded; check ``utf8_ok`` first)."""
    return F.col("content").cast("string")


def utf8_ok() -> Column:
    return F.coalesce(F.expr("is_valid_utf8(CAST(content AS STRING))"), F.lit(False))


# Appended after the file text to detect anything that follows its first JSON
# value; a file would have to contain this exact string to defeat the check.
_END_MARK = "vulnlens:end-of-file:5e1f0c7a"


def single_json_value(text_col: str) -> Column:
    """The text is exactly one complete JSON value, white space around it allowed.

    The text is wrapped as the first element of a two-element array whose
    second element is an end mark; the wrapper only parses as that array
    when nothing but white space follows the first value. Duplicate object
    keys are accepted, as JSON allows them.
    """
    wrapped = f"concat('[', {text_col}, '\\n,\"{_END_MARK}\"]')"
    return F.expr(
        f"coalesce(json_array_length({wrapped}) = 2 AND get_json_object({wrapped}, '$[1]') = {q(_END_MARK)}, false)"
    )


def json_object(text_col: str) -> Column:
    """The text's single JSON value is an object."""
    return single_json_value(text_col) & F.expr(f"json_object_keys({text_col}) IS NOT NULL")


def verdict() -> Column:
    """'utf8_error', 'json_error' or 'ok' for one file."""
    return (
        F.when(~utf8_ok(), F.lit("utf8_error"))
        .when(~single_json_value("CAST(content AS STRING)"), F.lit("json_error"))
        .otherwise(F.lit("ok"))
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Audit of every ``.json`` file at any depth: path, verdict, bytes."""
    return files.where(F.col("path").endswith(".json")).select(
        "path", verdict().alias("verdict"), F.length("content").cast("bigint").alias("bytes")
    )


def accepted_records(files: DataFrame, root: str = "cves") -> DataFrame:
    """Record files under a year folder that are UTF-8 and one JSON object, parsed.

    Adds ``year`` (the folder as an integer), ``record`` (the parsed fields
    of ``schemas.MITRE_RECORD``) and ``text`` (the record as written); keeps
    ``path`` and ``modified_at``. Unused columns are pruned by the optimizer.
    """
    under_year = files.where(F.col("path").rlike(record_path_pattern(root)))
    decoded = under_year.where(utf8_ok()).withColumn("__text", text())
    readable = decoded.where(json_object("__text"))
    year = F.regexp_extract("path", "^" + root.rstrip("/") + "/([0-9]{4})/", 1).cast("int")
    return readable.select(
        "path",
        year.alias("year"),
        "modified_at",
        F.from_json("__text", schemas.MITRE_RECORD).alias("record"),
        F.col("__text").alias("text"),
    )


def scanned_records(records: DataFrame) -> DataFrame:
    """path, year, cve_id and state of accepted records."""
    return records.select(
        "path", "year",
        F.col("record.cveMetadata.cveId").alias("cve_id"),
        F.col("record.cveMetadata.state").alias("state"),
    )


# --- field extraction -------------------------------------------------------

def first_metric_element() -> Column:
    """The first metrics element holding any CVSS version object."""
    return F.expr(
        "get(filter(record.containers.cna.metrics, x -> x.cvssV4_0 IS NOT NULL OR x.cvssV3_1 IS NOT NULL"
        " OR x.cvssV3_0 IS NOT NULL OR x.cvssV2_0 IS NOT NULL), 0)"
    )


def with_picked_metric(records: DataFrame, out: str = "__cvss") -> DataFrame:
    """Add the CVSS object of the first metrics element holding any version.

    Within that element the order is v4.0, v3.1, v3.0, v2.0; later elements
    are never consulted, even when they hold a higher version.
    """
    first = records.withColumn("__m0", first_metric_element())
    m0 = F.col("__m0")
    return first.withColumn(
        out, F.coalesce(m0["cvssV4_0"], m0["cvssV3_1"], m0["cvssV3_0"], m0["cvssV2_0"])
    ).drop("__m0")


def reference_list() -> Column:
    """URLs of references that have one, in order."""
    return F.expr("transform(filter(coalesce(record.containers.cna.references, array()), r -> r.url IS NOT NULL), r -> r.url)")


def references_text() -> Column:
    return F.array_join(reference_list(), "; ")


def packetstorm() -> Column:
    """Some single URL names packetstorm and exploit or /files/, and not advisories."""
    return F.expr(
        "coalesce(exists(record.containers.cna.references, r -> r.url IS NOT NULL"
        " AND contains(r.url, 'packetstorm') AND (contains(r.url, 'exploit') OR contains(r.url, '/files/'))"
        " AND NOT contains(r.url, 'advisories')), false)"
    )


def impacted_product() -> Column:
    return F.coalesce(F.expr("get(record.containers.cna.affected, 0).product"), F.lit("Unknown Product"))


def impacted_versions() -> Column:
    """'<version> (<status>)' items of the first affected entry joined by '; '."""
    return F.expr(
        "CASE WHEN get(record.containers.cna.affected, 0).versions IS NULL THEN 'No versions available'"
        " ELSE array_join(transform(get(record.containers.cna.affected, 0).versions,"
        " v -> concat(coalesce(v.version, 'Unspecified'), ' (', coalesce(v.status, 'No status'), ')')), '; ') END"
    )


def description() -> Column:
    return F.coalesce(F.expr("get(record.containers.cna.descriptions, 0).value"), F.lit(""))


def problem_description() -> Column:
    return F.coalesce(
        F.expr("get(get(record.containers.cna.problemTypes, 0).descriptions, 0).description"), F.lit("")
    )


def meta(field: str, default: str) -> Column:
    return F.coalesce(F.col(f"record.cveMetadata.{field}"), F.lit(default))


FLAT_COLUMNS = [
    "Mitre_CVE_ID", "Mitre_Date_Published", "Mitre_Date_Updated", "Mitre_Description",
    "Mitre_Problem_Description", "Mitre_References", "Mitre_Assigner_Org", "Mitre_Impacted_Product",
    "Mitre_Impacted_Product_Versions", "Mitre_Report_State", "Mitre_PacketStorm", "Mitre_version",
    "Mitre_vectorString",
]


def flatten_records(records: DataFrame, keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """The flat, prefixed MITRE catalog row of each accepted record, with the defaults."""
    return (
        with_picked_metric(records)
        .select(
            *keep,
            meta("cveId", "Unknown CVE_ID").alias("Mitre_CVE_ID"),
            meta("datePublished", "Unknown Date Published").alias("Mitre_Date_Published"),
            meta("dateUpdated", "Unknown Date Updated").alias("Mitre_Date_Updated"),
            description().alias("Mitre_Description"),
            problem_description().alias("Mitre_Problem_Description"),
            references_text().alias("Mitre_References"),
            meta("assignerShortName", "Unknown Assigner Org").alias("Mitre_Assigner_Org"),
            impacted_product().alias("Mitre_Impacted_Product"),
            impacted_versions().alias("Mitre_Impacted_Product_Versions"),
            meta("state", "").alias("Mitre_Report_State"),
            packetstorm().alias("Mitre_PacketStorm"),
            F.col("__cvss.version").alias("Mitre_version"),
            F.col("__cvss.vectorString").alias("Mitre_vectorString"),
        )
    )


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Prefix every column that does not already start with ``prefix``; idempotent."""
    return df.toDF(*[c if c.startswith(prefix) else prefix + c for c in df.columns])


def union_drifting_schemas(frames: list[DataFrame]) -> DataFrame:
    """Union-all by column name; a column a frame lacks is NULL in its rows."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out

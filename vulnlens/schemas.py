"""Declared schemas of the landed source tables and of the raw JSON documents.

Every source is read with one of these schemas; nothing is inferred, so a
drifting file fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql.types import StructType

_METRIC = (
    "array<struct<source:string, type:string,"
    " cvssData:struct<version:string, vectorString:string>>>"
)

_NVD_FIELDS = {
    "descriptions": "array<struct<lang:string, value:string>>",
    # ``cvssMetricV4`` is the key some clients use for v4.0 metrics; it is read when present and NULL otherwise.
    "metrics": (f"struct<cvssMetricV40:{_METRIC}, cvssMetricV4:{_METRIC},"
                f" cvssMetricV31:{_METRIC}, cvssMetricV30:{_METRIC}, cvssMetricV2:{_METRIC}>"),
    "references": "array<struct<url:string, source:string, tags:array<string>>>",
    "weaknesses": "array<struct<source:string, type:string, description:array<struct<lang:string, value:string>>>>",
    "configurations": "string",
}

# One row per CVE record of an NVD API pull.
_NVD_RECORDS_DDL = (
    "landing_id bigint, pulled_at timestamp_ntz, pull_kind string, start_index bigint,"
    " total_results bigint, page_pos int, cve_id string, source_identifier string,"
    " published string, last_modified string, vuln_status string, "
    + ", ".join(f"{name} {kind}" for name, kind in _NVD_FIELDS.items())
)

# One API response page, with the folders that name its pull.
_NVD_PAGE_DDL = (
    "startIndex bigint, totalResults bigint, vulnerabilities array<struct<cve:struct<"
    "id:string, sourceIdentifier:string, published:string, lastModified:string, vulnStatus:string, "
    + ", ".join(f"{name}:{kind}" for name, kind in _NVD_FIELDS.items())
    + ">>>, pull_kind string, pull_time string"
)

# One row per file of a CVE record repository checkout.
_MITRE_FILES_DDL = ("path string, content binary, modified_at timestamp_ntz")

_CVSS_OBJECT = "struct<version:string, vectorString:string>"

# The fields of a CVE JSON 5.x record that the catalog uses.
_MITRE_RECORD_DDL = (
    "cveMetadata struct<cveId:string, state:string, datePublished:string,"
    " dateUpdated:string, assignerShortName:string>,"
    " containers struct<cna:struct<"
    " descriptions:array<struct<lang:string, value:string>>,"
    " problemTypes:array<struct<descriptions:array<struct<lang:string, description:string>>>>,"
    " references:array<struct<url:string>>,"
    " affected:array<struct<product:string, versions:array<struct<version:string, status:string>>>>,"
    f" metrics:array<struct<cvssV4_0:{_CVSS_OBJECT}, cvssV3_1:{_CVSS_OBJECT},"
    f" cvssV3_0:{_CVSS_OBJECT}, cvssV2_0:{_CVSS_OBJECT}>>>>"
)

_KEV_ENTRIES_DDL = (
    "cve_id string, catalog_version string, vendor_project string, product string,"
    " vulnerability_name string, date_added string, short_description string,"
    " required_action string, due_date string, known_ransomware_campaign_use string,"
    " notes string, cwes array<string>"
)

_EPSS_SCORES_DDL = (
    "cve string, data_date date, epss double, percentile double, model_version string"
)

_EXPLOITDB_ROWS_DDL = (
    "id bigint, file string, description string, date_published string, author string,"
    " type string, platform string, port int, verified int, codes string, tags string,"
    " aliases string"
)

_MSF_MODULES_DDL = (
    "module_key string, name string, fullname string, module_type string, rank int,"
    " disclosure_date string, references array<string>, description string,"
    " authors array<string>, mod_time string"
)

_POC_FILES_DDL = ("path string, content string")

_RCA_TREE_DDL = ("path string, type string, sha string, size bigint")

_NUCLEI_TEMPLATES_DDL = (
    "file_path string, template_id string,"
    " info struct<name:string, severity:string, description:string>"
)

_VULNCHECK_KEV_DDL = (
    "entry_id bigint, archive string, vendor_project string, product string,"
    " vulnerability_name string, cve array<string>, date_added string,"
    " xdb array<struct<xdb_id:string, xdb_url:string, exploit_type:string>>"
)

_WATCHLIST_DDL = (
    "watch_id bigint, team string, cve_text string, added_at timestamp_ntz"
)

# Raw documents of the feeds as their publishers serve them.
# One row per entry of a feed's daily file; ``entry`` is a row of the feed's own table as JSON.
_FEED_DOWNLOADS_DDL = ("row_id bigint, feed string, run_date date, landed_at timestamp_ntz, entry string")

_KEV_DOCUMENT_DDL = (
    "catalogVersion string,"
    " vulnerabilities array<struct<cveID:string, knownRansomwareCampaignUse:string>>"
)
METASPLOIT_DOCUMENT = "map<string, struct<references:array<string>>>"
_NUCLEI_LINE_DDL = ("ID string")
VULNCHECK_DOCUMENT = "array<struct<cve:array<string>>>"
_PROJECT_ZERO_DOCUMENT_DDL = ("tree array<struct<path:string>>")

_TABLES = {
    "nvd_records": "NVD_RECORDS",
    "mitre_files": "MITRE_FILES",
    "kev_entries": "KEV_ENTRIES",
    "epss_scores": "EPSS_SCORES",
    "exploitdb_rows": "EXPLOITDB_ROWS",
    "msf_modules": "MSF_MODULES",
    "poc_files": "POC_FILES",
    "rca_tree": "RCA_TREE",
    "nuclei_templates": "NUCLEI_TEMPLATES",
    "vulncheck_kev": "VULNCHECK_KEV",
    "watchlist": "WATCHLIST",
    "feed_downloads": "FEED_DOWNLOADS",
}


@cache
def _parsed(name: str) -> StructType:
    return StructType.fromDDL(globals()[f"_{name}_DDL"])


def landed(table: str) -> StructType:
    """The declared schema of a landed table."""
    return _parsed(_TABLES[table])


def __getattr__(name: str) -> StructType:
    # Schemas are parsed on first use: parsing needs an active Spark session,
    # which Python workers importing this module do not have.
    if f"_{name}_DDL" in globals():
        return _parsed(name)
    raise AttributeError(name)

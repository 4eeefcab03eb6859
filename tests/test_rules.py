"""The temporal rules by value: every cut-off, version text and status. All rows are made up for the tests."""

import pytest

from vulnlens.operators import rules
from vulnlens.policy import SIGNALS

COLUMNS = {
    "CVE_ID": "string", "has_nvd": "boolean", "has_mitre": "boolean",
    "NVD_vectorString": "string", "NVD_version": "string", "NVD_Vulnerability_Status": "string",
    "NVD_Patch": "boolean", "NVD_has_reference": "boolean",
    "Mitre_vectorString": "string", "Mitre_version": "string", "Mitre_Report_State": "string", "Mitre_References": "string",
} | {name: "int" for name in SIGNALS}


def judged(spark, rows):
    """The rule outputs of catalog rows, in order; columns that a row does not give are null."""
    full = [tuple({"CVE_ID": str(i), "has_nvd": True, "has_mitre": False, **row}.get(c) for c in COLUMNS)
            for i, row in enumerate(rows)]
    df = spark.createDataFrame(full, ", ".join(f"{c} {t}" for c, t in COLUMNS.items()))
    df = rules.legacy_policy(rules.temporal_rules(rules.count_flagging_sources(rules.effective_cvss(df))))
    return sorted(df.collect(), key=lambda r: int(r.CVE_ID))


def test_exploit_maturity_at_every_count(spark):
    v2 = ["U", "POC", "POC", "POC", "F", "F", "F", "H", "H", "H", "H"]
    v3 = ["U", "P", "P", "P", "F", "F", "F", "H", "H", "H", "H"]
    v4 = ["U", "P", "P", "P", "P", "A", "A", "A", "A", "A", "A"]
    expected = {"2": v2, "2.0": v2, "3": v3, "3.0": v3, "3.1": v3, "4": v4, "4.0": v4, "1.0": [None] * 11}
    cases = [(version, n) for version in expected for n in range(11)]
    rows = judged(spark, [{"NVD_version": v, **dict.fromkeys(SIGNALS[:n], 1)} for v, n in cases])
    for (version, n), row in zip(cases, rows):
        letter = expected[version][n]
        assert row.Sum_of_Flagging_Sources == n
        assert (row.E_v4 if version[0] == "4" else row.E) == (letter and f"E:{letter}"), (version, n)


def test_a_signal_counts_only_when_it_is_one(spark):
    (row,) = judged(spark, [{"KEV": 0, "Nuclei": 2, "ExploitDB": 1}])
    assert (row.KEV, row.Nuclei, row.ExploitDB, row.Metasploit_Module, row.Sum_of_Flagging_Sources) == (0, 0, 1, 0, 1)


def test_effective_values_come_from_nvd_first(spark):
    both, mitre, mitre_bare, feed = judged(spark, [
        {"has_mitre": True, "NVD_vectorString": "n", "Mitre_vectorString": "m", "Mitre_version": "3.1",
         "NVD_Vulnerability_Status": "Analyzed", "Mitre_Report_State": "PUBLISHED", "NVD_has_reference": False,
         "Mitre_References": "https://example.org"},
        {"has_nvd": False, "has_mitre": True, "Mitre_vectorString": "m", "Mitre_References": "https://example.org"},
        {"has_nvd": False, "has_mitre": True, "Mitre_References": ""},
        {"has_nvd": False},
    ])
    assert (both.cvss_vector_used, both.cvss_version_used, both.cvss_report_confidence, both.cvss_has_reference) == (
        "n", "3.1", "Analyzed", False)
    assert (mitre.cvss_vector_used, mitre.cvss_has_reference) == ("m", True)
    assert mitre_bare.cvss_has_reference is False and feed.cvss_has_reference is None


@pytest.mark.parametrize("version, official, temporary", [("2.0", "RL:OF", "RL:TF"), ("3.1", "RL:O", "RL:T"), ("4.0", None, None)])
def test_remediation_level(spark, version, official, temporary):
    rows = judged(spark, [{"NVD_version": version, "NVD_Patch": patch, "NVD_has_reference": reference}
                          for patch, reference in ((True, True), (True, False), (False, True), (None, True), (False, False), (None, None))])
    none = official and "RL:U"
    assert [r.RL for r in rows] == [official, official, temporary, temporary, none, none]


@pytest.mark.parametrize("version, rejected, pending, confirmed",
                         [("2", "RC:UC", "RC:UR", "RC:C"), ("3.0", "RC:U", "RC:R", "RC:C"), ("4", None, None, None)])
def test_report_confidence(spark, version, rejected, pending, confirmed):
    expected = {"Rejected": rejected, " REJECTED ": rejected, "Received": pending, "Awaiting Analysis": pending,
                "Undergoing Analysis": pending, "Analyzed": confirmed, "Modified": confirmed, "Deferred": confirmed, None: confirmed}
    rows = judged(spark, [{"NVD_version": version, "NVD_Vulnerability_Status": s} for s in expected])
    assert [r.RC for r in rows] == list(expected.values())
    (by_mitre,) = judged(spark, [{"NVD_version": version, "NVD_Vulnerability_Status": "Analyzed", "Mitre_Report_State": "REJECTED"}])
    assert by_mitre.RC == rejected


def test_vectors_lose_their_own_temporal_metrics_and_get_ours(spark):
    v3, v4, v2, none = judged(spark, [
        {"NVD_version": "3.1", "NVD_vectorString": "CVSS:3.1/AV:N/E:H/RL:O/PR:N/RC:C", "KEV": 1, "NVD_Patch": True},
        {"NVD_version": "4.0", "NVD_vectorString": "CVSS:4.0/AV:N/RE:L/E:A"},
        {"NVD_version": "2.0", "NVD_vectorString": "AV:N/AC:L", "NVD_Vulnerability_Status": "Received"},
        {"NVD_version": "2.0"},
    ])
    assert (v3.stripped_vector, v3.temporal_vector) == ("CVSS:3.1/AV:N/PR:N", "CVSS:3.1/AV:N/PR:N/E:P/RL:O/RC:C")
    assert (v4.stripped_vector, v4.temporal_vector) == ("CVSS:4.0/AV:N/RE:L", "CVSS:4.0/AV:N/RE:L/E:U")
    assert v2.temporal_vector == "AV:N/AC:L/E:U/RL:U/RC:UR"
    assert none.stripped_vector is None and none.temporal_vector is None


def test_the_earlier_weighted_rule(spark):
    cases = [
        ((), "Unproven", "E:U"), (("KEV",), "PoC", "E:P"), (("KEV", "Nuclei"), "Functional", "E:F"),
        (("Metasploit_Module",), "Functional", "E:F"), (("KEV", "Ransomware_Affiliation"), "Functional", "E:F"),
        (("POC_In_Github", "ExploitDB", "Metasploit_Module"), "High", "E:H"),
        (("Metasploit_Module", "Ransomware_Affiliation"), "High", "E:H"), (("Vulncheck_KEV", "EPSS_Above_Threshold"), "Unproven", "E:U"),
    ]
    rows = judged(spark, [{"NVD_version": "3.1", **dict.fromkeys(names, 1)} for names, _, _ in cases])
    assert [(r.legacy_level, r.legacy_E) for r in rows] == [(level, token) for _, level, token in cases]
    v2, v4 = judged(spark, [{"NVD_version": "2.0", "KEV": 1}, {"NVD_version": "4.0", "Metasploit_Module": 1}])
    assert (v2.legacy_E, v4.legacy_E) == ("E:POC", "E:A")

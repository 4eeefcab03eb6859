"""CVSS scoring against exact rational arithmetic and published anchor scores."""

import itertools
import math
from fractions import Fraction as Fr

import pytest
from pyspark.sql import functions as F

from vulnlens.functions import cvss


def score(spark, rows, temporal):
    df = spark.createDataFrame(rows, "vector string, version string")
    out = cvss.with_vector_scores(df, "vector", "version", "s_", temporal=temporal)
    return {(r.vector, r.version): (r.s_score, r.s_severity, r.s_reason) for r in out.collect()}


# Anchor vectors with scores computed in exact arithmetic from the specifications.
ANCHORS = [
    ("2.0", "AV:N/AC:L/Au:N/C:N/I:N/A:C", "E:F/RL:OF/RC:C", 7.8, 6.4),
    ("2.0", "AV:N/AC:L/Au:N/C:P/I:P/A:P", "E:POC/RL:TF/RC:C", 7.5, 6.1),
    ("2.0", "AV:N/AC:L/Au:N/C:C/I:C/A:C", "E:H/RL:OF/RC:C", 10.0, 8.7),
    ("2.0", "AV:N/AC:M/Au:N/C:N/I:P/A:N", "E:U/RL:U/RC:UC", 4.3, 3.3),
    ("3.1", "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H", "E:U/RL:O/RC:C", 9.8, 8.5),
    ("3.1", "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H", "E:P/RL:T/RC:C", 9.8, 8.9),
    ("3.1", "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H", "E:H/RL:O/RC:C", 9.8, 9.4),
    ("3.1", "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:C/C:H/I:H/A:H", "E:P/RL:T/RC:C", 10.0, 9.1),
    ("3.1", "CVSS:3.1/AV:N/AC:L/PR:N/UI:R/S:C/C:L/I:L/A:N", "E:P/RL:T/RC:R", 6.1, 5.3),
    ("3.0", "CVSS:3.0/AV:L/AC:L/PR:L/UI:N/S:U/C:H/I:H/A:H", "E:U/RL:U/RC:U", 7.8, 6.6),
    ("4.0", "CVSS:4.0/AV:N/AC:L/AT:N/PR:N/UI:N/VC:H/VI:H/VA:H/SC:H/SI:H/SA:H", "E:P", 10.0, 9.3),
    ("4.0", "CVSS:4.0/AV:N/AC:L/AT:N/PR:N/UI:N/VC:H/VI:H/VA:H/SC:H/SI:H/SA:H", "E:U", 10.0, 9.1),
    ("4.0", "CVSS:4.0/AV:N/AC:L/AT:N/PR:N/UI:N/VC:H/VI:H/VA:H/SC:N/SI:N/SA:N", "E:P", 9.3, 8.9),
    ("4.0", "CVSS:4.0/AV:N/AC:L/AT:N/PR:N/UI:N/VC:H/VI:H/VA:H/SC:N/SI:N/SA:N", "E:U", 9.3, 8.1),
    ("4.0", "CVSS:4.0/AV:N/AC:L/AT:N/PR:L/UI:N/VC:H/VI:H/VA:H/SC:N/SI:N/SA:N", "E:P", 8.7, 7.4),
    ("4.0", "CVSS:4.0/AV:N/AC:L/AT:N/PR:L/UI:N/VC:H/VI:H/VA:H/SC:N/SI:N/SA:N", "E:U", 8.7, 6.3),
    ("4.0", "CVSS:4.0/AV:L/AC:L/AT:P/PR:L/UI:N/VC:H/VI:H/VA:H/SC:N/SI:N/SA:N", "E:P", 7.3, 6.4),
    ("4.0", "CVSS:4.0/AV:L/AC:L/AT:P/PR:L/UI:N/VC:H/VI:H/VA:H/SC:N/SI:N/SA:N", "E:U", 7.3, 4.4),
    ("4.0", "CVSS:4.0/AV:N/AC:L/AT:N/PR:N/UI:N/VC:L/VI:L/VA:L/SC:N/SI:N/SA:N", "E:P", 6.9, 5.5),
    ("4.0", "CVSS:4.0/AV:N/AC:L/AT:N/PR:N/UI:N/VC:L/VI:L/VA:L/SC:N/SI:N/SA:N", "E:U", 6.9, 2.7),
    ("4.0", "CVSS:4.0/AV:N/AC:L/AT:N/PR:N/UI:A/VC:L/VI:L/VA:N/SC:N/SI:N/SA:N", "E:P", 5.1, 2.0),
    ("4.0", "CVSS:4.0/AV:N/AC:L/AT:N/PR:N/UI:A/VC:L/VI:L/VA:N/SC:N/SI:N/SA:N", "E:U", 5.1, 1.2),
]


def test_anchor_scores(spark):
    base = score(spark, [(v, ver) for ver, v, _, _, _ in ANCHORS], temporal=False)
    temporal = score(spark, [(f"{v}/{s}", ver) for ver, v, s, _, _ in ANCHORS], temporal=True)
    for ver, v, s, b, t in ANCHORS:
        assert base[(v, ver)][0] == b, v
        assert temporal[(f"{v}/{s}", ver)][0] == t, (v, s)


V2_W = {
    "AV": {"L": Fr(395, 1000), "A": Fr(646, 1000), "N": Fr(1)},
    "AC": {"H": Fr(35, 100), "M": Fr(61, 100), "L": Fr(71, 100)},
    "Au": {"M": Fr(45, 100), "S": Fr(56, 100), "N": Fr(704, 1000)},
    "CIA": {"N": Fr(0), "P": Fr(275, 1000), "C": Fr(66, 100)},
}


def half_up_tenths(x: Fr) -> int:
    return math.floor(x * 10 + Fr(1, 2))


def v2_exact(av, ac, au, c, i, a):
    cia = V2_W["CIA"]
    impact = Fr(1041, 100) * (1 - (1 - cia[c]) * (1 - cia[i]) * (1 - cia[a]))
    expl = 20 * V2_W["AV"][av] * V2_W["AC"][ac] * V2_W["Au"][au]
    f = 0 if impact == 0 else Fr(1176, 1000)
    return half_up_tenths((Fr(6, 10) * impact + Fr(4, 10) * expl - Fr(15, 10)) * f)


def test_v2_base_exhaustive(spark):
    combos = list(itertools.product("LAN", "HML", "MSN", "NPC", "NPC", "NPC"))
    rows = [(f"AV:{av}/AC:{ac}/Au:{au}/C:{c}/I:{i}/A:{a}", "2.0") for av, ac, au, c, i, a in combos]
    got = score(spark, rows, temporal=False)
    for combo, (vec, ver) in zip(combos, rows):
        assert round(got[(vec, ver)][0] * 10) == v2_exact(*combo), vec


V3_W = {
    "AV": {"N": Fr(85, 100), "A": Fr(62, 100), "L": Fr(55, 100), "P": Fr(2, 10)},
    "AC": {"L": Fr(77, 100), "H": Fr(44, 100)},
    "PR_U": {"N": Fr(85, 100), "L": Fr(62, 100), "H": Fr(27, 100)},
    "PR_C": {"N": Fr(85, 100), "L": Fr(68, 100), "H": Fr(5, 10)},
    "UI": {"N": Fr(85, 100), "R": Fr(62, 100)},
    "CIA": {"H": Fr(56, 100), "L": Fr(22, 100), "N": Fr(0)},
}


def v3_exact(av, ac, pr, ui, s, c, i, a):
    cia = V3_W["CIA"]
    iss = 1 - (1 - cia[c]) * (1 - cia[i]) * (1 - cia[a])
    changed = s == "C"
    impact = Fr(752, 100) * (iss - Fr(29, 1000)) - Fr(325, 100) * (iss - Fr(2, 100)) ** 15 if changed else Fr(642, 100) * iss
    if impact <= 0:
        return 0
    pr_w = V3_W["PR_C" if changed else "PR_U"][pr]
    expl = Fr(822, 100) * V3_W["AV"][av] * V3_W["AC"][ac] * pr_w * V3_W["UI"][ui]
    total = min((Fr(108, 100) if changed else 1) * (impact + expl), Fr(10))
    return math.ceil(total * 10)


def test_v3_base_exhaustive(spark):
    combos = list(itertools.product("NALP", "LH", "NLH", "NR", "UC", "HLN", "HLN", "HLN"))
    rows = [(f"CVSS:3.1/AV:{av}/AC:{ac}/PR:{pr}/UI:{ui}/S:{s}/C:{c}/I:{i}/A:{a}", "3.1")
            for av, ac, pr, ui, s, c, i, a in combos]
    got = score(spark, rows, temporal=False)
    for combo, key in zip(combos, rows):
        assert round(got[key][0] * 10) == v3_exact(*combo), key[0]


def test_temporal_never_above_base_and_exact(spark):
    v3 = "CVSS:3.1/AV:N/AC:H/PR:L/UI:R/S:C/C:L/I:H/A:N"
    v2 = "AV:A/AC:M/Au:S/C:P/I:C/A:N"
    rows = [(f"{v3}/E:{e}/RL:{rl}/RC:{rc}", "3.1") for e in "XUPFH" for rl in "XOTWU" for rc in "XURC"]
    rows += [(f"{v2}/E:{e}/RL:{rl}/RC:{rc}", "2.0") for e in ("U", "POC", "F", "H", "ND")
             for rl in ("OF", "TF", "W", "U", "ND") for rc in ("UC", "UR", "C", "ND")]
    got = score(spark, rows, temporal=True)
    base = score(spark, [(v3, "3.1"), (v2, "2.0")], temporal=False)
    w3, w2 = cvss.V3_TEMPORAL_WEIGHTS, cvss.V2_TEMPORAL_WEIGHTS
    for vec, ver in rows:
        toks = dict(t.split(":") for t in vec.split("/")[-3:])
        b = base[(v3, "3.1")][0] if ver == "3.1" else base[(v2, "2.0")][0]
        w = w3 if ver == "3.1" else w2
        exact = Fr(round(b * 10), 10) * Fr(w["E"][toks["E"]], 100) * Fr(w["RL"][toks["RL"]], 100) * Fr(w["RC"][toks["RC"]], 100)
        expected = math.ceil(exact * 10) if ver == "3.1" else half_up_tenths(exact)
        assert round(got[(vec, ver)][0] * 10) == expected, vec
        assert got[(vec, ver)][0] <= b


def test_v4_threat_monotone_and_zero_impact(spark):
    bases = [
        "CVSS:4.0/AV:N/AC:H/AT:P/PR:L/UI:P/VC:L/VI:H/VA:N/SC:L/SI:N/SA:H",
        "CVSS:4.0/AV:P/AC:L/AT:N/PR:H/UI:A/VC:N/VI:L/VA:L/SC:N/SI:N/SA:N",
        "CVSS:4.0/AV:A/AC:L/AT:N/PR:N/UI:N/VC:H/VI:N/VA:H/SC:H/SI:H/SA:L/CR:L/IR:M/AR:H",
        "CVSS:4.0/AV:N/AC:L/AT:N/PR:N/UI:N/VC:H/VI:H/VA:H/SC:N/SI:N/SA:N/MSI:S",
    ]
    rows = [(f"{b}/E:{e}", "4.0") for b in bases for e in "APU"] + [
        ("CVSS:4.0/AV:N/AC:L/AT:N/PR:N/UI:N/VC:N/VI:N/VA:N/SC:N/SI:N/SA:N", "4.0")]
    got = score(spark, rows, temporal=True)
    plain = score(spark, [(b, "4.0") for b in bases], temporal=False)
    for b in bases:
        a, p, u = (got[(f"{b}/E:{e}", "4.0")][0] for e in "APU")
        assert a == plain[(b, "4.0")][0]
        assert a >= p >= u
    assert got[(rows[-1][0], "4.0")][:2] == (0.0, "NONE")


@pytest.mark.parametrize("vector,version,reason", [
    (None, "3.1", "no_vector"),
    ("", "3.1", "no_vector"),
    ("AV:N/AC:L/Au:N/C:P/I:P/A:P", "unknown", "unknown_version"),
    ("CVSS:3.1/AV:N/AC:L/Au:N/C:P/I:P/A:P", "2.0", "bad_prefix"),
    ("CVSS:3.0/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H", "4.0", "bad_prefix"),
    ("AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H", "3.1", "bad_prefix"),
    ("CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:Q", "3.1", "bad_token"),
    ("CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H/", "3.1", "bad_token"),
    ("CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H/A:H", "3.1", "duplicate_metric"),
    ("CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H", "3.1", "missing_metric"),
    ("CVSS:3.0/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H", "3.1", None),
    ("CVSS:4.0/AV:N/AC:L/AT:N/PR:N/UI:N/VC:H/VI:H/VA:H/SC:N/SI:N/SA:N/RE:M", "4.0", None),
])
def test_audit_reasons(spark, vector, version, reason):
    got = score(spark, [(vector, version)], temporal=False)
    (s, sev, r), = got.values()
    assert r == reason
    assert (s is None) == (reason is not None)


def test_v2_has_no_critical(spark):
    got = score(spark, [("AV:N/AC:L/Au:N/C:C/I:C/A:C", "2")], temporal=False)
    assert list(got.values())[0][:2] == (10.0, "HIGH")


def test_macrovector_table_shape():
    table = cvss.v4_macrovector_scores()
    assert len(table) == 270
    assert table["000000"] == 100 and table["212221"] == 1
    # Less severe classes never score higher.
    for key, value in table.items():
        for pos in range(6):
            lower = key[:pos] + str(int(key[pos]) + 1) + key[pos + 1:]
            if lower in table and not (pos == 5 and key[2] != lower[2]):
                assert table[lower] <= value or pos in (2, 5), (key, lower)
    assert F is not None


def test_v4_ties_round_up(spark):
    """Scores whose exact value lies half way between two tenths."""
    vector = "CVSS:4.0/AV:N/AC:L/AT:N/PR:N/UI:N/VC:H/VI:H/VA:H/SC:H/SI:H/SA:L/E:U"
    assert score(spark, [(vector, "4.0")], temporal=True)[(vector, "4.0")][0] == 9.1

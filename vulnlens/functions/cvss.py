"""CVSS v2, v3.x and v4.0 scoring as native Spark column expressions.

Scores are computed per row with built-in expressions only, so a table of
vectors is scored inside whole-stage code generation without a Python
worker. Results are integer tenths (``score10``); divide by 10 for display.

* v2 uses exact integer arithmetic (weights scaled to thousandths), rounded
  half up as FIRST's v2.0 guide defines.
* v3.0 and v3.1 use the v3.1 base equations with the Appendix A Roundup,
  and exact integer arithmetic for the temporal step.
* v4.0 follows FIRST's reference calculator: macrovector lookup, severity
  distance interpolation and ``Math.round`` style rounding, all in double
  arithmetic evaluated in the calculator's order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# --------------------------------------------------------------------------
# Metric definitions (FIRST CVSS v2.0, v3.1 and v4.0 specifications).
# --------------------------------------------------------------------------

# Allowed values per metric, v2.0 (base, temporal, environmental).
V2_METRICS: dict[str, tuple[str, ...]] = {
    "AV": ("L", "A", "N"), "AC": ("H", "M", "L"), "Au": ("M", "S", "N"),
    "C": ("N", "P", "C"), "I": ("N", "P", "C"), "A": ("N", "P", "C"),
    "E": ("U", "POC", "F", "H", "ND"), "RL": ("OF", "TF", "W", "U", "ND"),
    "RC": ("UC", "UR", "C", "ND"),
    "CDP": ("N", "L", "LM", "MH", "H", "ND"), "TD": ("N", "L", "M", "H", "ND"),
    "CR": ("L", "M", "H", "ND"), "IR": ("L", "M", "H", "ND"), "AR": ("L", "M", "H", "ND"),
}
V2_MANDATORY = ("AV", "AC", "Au", "C", "I", "A")

# Allowed values per metric, v3.0 and v3.1.
V3_METRICS: dict[str, tuple[str, ...]] = {
    "AV": ("N", "A", "L", "P"), "AC": ("L", "H"), "PR": ("N", "L", "H"), "UI": ("N", "R"),
    "S": ("U", "C"), "C": ("H", "L", "N"), "I": ("H", "L", "N"), "A": ("H", "L", "N"),
    "E": ("X", "U", "P", "F", "H"), "RL": ("X", "O", "T", "W", "U"), "RC": ("X", "U", "R", "C"),
    "CR": ("X", "L", "M", "H"), "IR": ("X", "L", "M", "H"), "AR": ("X", "L", "M", "H"),
    "MAV": ("X", "N", "A", "L", "P"), "MAC": ("X", "L", "H"), "MPR": ("X", "N", "L", "H"),
    "MUI": ("X", "N", "R"), "MS": ("X", "U", "C"),
    "MC": ("X", "N", "L", "H"), "MI": ("X", "N", "L", "H"), "MA": ("X", "N", "L", "H"),
}
V3_MANDATORY = ("AV", "AC", "PR", "UI", "S", "C", "I", "A")

# Allowed values per metric, v4.0 (base, threat, environmental, supplemental).
V4_METRICS: dict[str, tuple[str, ...]] = {
    "AV": ("N", "A", "L", "P"), "AC": ("L", "H"), "AT": ("N", "P"), "PR": ("N", "L", "H"),
    "UI": ("N", "P", "A"), "VC": ("H", "L", "N"), "VI": ("H", "L", "N"), "VA": ("H", "L", "N"),
    "SC": ("H", "L", "N"), "SI": ("H", "L", "N"), "SA": ("H", "L", "N"),
    "E": ("X", "A", "P", "U"),
    "CR": ("X", "H", "M", "L"), "IR": ("X", "H", "M", "L"), "AR": ("X", "H", "M", "L"),
    "MAV": ("X", "N", "A", "L", "P"), "MAC": ("X", "L", "H"), "MAT": ("X", "N", "P"),
    "MPR": ("X", "N", "L", "H"), "MUI": ("X", "N", "P", "A"),
    "MVC": ("X", "H", "L", "N"), "MVI": ("X", "H", "L", "N"), "MVA": ("X", "H", "L", "N"),
    "MSC": ("X", "H", "L", "N"), "MSI": ("X", "S", "H", "L", "N"), "MSA": ("X", "S", "H", "L", "N"),
    "S": ("X", "N", "P"), "AU": ("X", "N", "Y"), "R": ("X", "A", "U", "I"), "V": ("X", "D", "C"),
    "RE": ("X", "L", "M", "H"), "U": ("X", "Clear", "Green", "Amber", "Red"),
}
V4_MANDATORY = ("AV", "AC", "AT", "PR", "UI", "VC", "VI", "VA", "SC", "SI", "SA")

# Temporal weights in hundredths; absent, X and ND weigh 100.
V2_TEMPORAL_WEIGHTS = {
    "E": {"U": 85, "POC": 90, "F": 95, "H": 100, "ND": 100},
    "RL": {"OF": 87, "TF": 90, "W": 95, "U": 100, "ND": 100},
    "RC": {"UC": 90, "UR": 95, "C": 100, "ND": 100},
}
V3_TEMPORAL_WEIGHTS = {
    "E": {"X": 100, "U": 91, "P": 94, "F": 97, "H": 100},
    "RL": {"X": 100, "O": 95, "T": 96, "W": 97, "U": 100},
    "RC": {"X": 100, "U": 92, "R": 96, "C": 100},
}

# CVSS v4.0 macrovector scores from FIRST's published lookup table. Each line
# is EQ1EQ2, EQ3EQ6, then the scores in tenths for (EQ4, EQ5) = 00, 01, 02,
# 10, 11, 12, 20, 21, 22. EQ3 = 2 only occurs with EQ6 = 1.
V4_MACROVECTOR_TABLE = """
00 00 100 98 95 100 93 91 93 89 81
00 01 99 95 92 96 87 81 90 80 68
00 10 98 95 90 93 89 81 88 78 69
00 11 95 92 84 92 81 65 80 70 48
00 21 92 82 72 79 69 50 69 55 27
01 00 99 95 92 95 90 84 92 82 72
01 01 97 92 85 91 83 71 81 71 53
01 10 95 92 85 92 80 70 84 71 50
01 11 93 85 73 82 72 59 70 52 30
01 21 86 75 52 71 52 29 63 29 17
10 00 98 94 91 94 86 77 87 74 63
10 01 95 87 81 89 74 64 75 63 49
10 10 94 88 76 86 74 59 72 57 52
10 11 89 77 67 76 58 50 57 52 25
10 21 83 70 54 65 58 26 53 21 13
11 00 95 88 76 90 75 61 77 68 52
11 01 90 76 70 77 62 53 66 59 30
11 10 89 76 62 74 57 47 61 57 24
11 11 78 67 58 59 57 23 52 29 16
11 21 71 59 30 58 26 15 23 13 6
20 00 93 86 75 86 74 56 70 52 40
20 01 87 72 58 74 61 34 54 40 22
20 10 85 74 62 72 55 46 53 34 19
20 11 75 55 51 57 41 19 36 19 8
20 21 64 51 20 47 21 11 24 9 4
21 00 88 73 60 73 59 41 54 45 20
21 01 75 53 50 55 40 20 43 22 11
21 10 75 58 40 61 48 20 46 17 8
21 11 55 45 21 51 18 9 18 7 2
21 21 53 24 14 24 12 5 10 3 1
"""


def v4_macrovector_scores() -> dict[str, int]:
    """The lookup table keyed by the six EQ digits in order EQ1..EQ6."""
    table: dict[str, int] = {}
    for line in V4_MACROVECTOR_TABLE.strip().splitlines():
        eq12, eq36, *scores = line.split()
        cells = [(eq4, eq5) for eq4 in "012" for eq5 in "012"]
        for (eq4, eq5), score in zip(cells, scores):
            table[eq12 + eq36[0] + eq4 + eq5 + eq36[1]] = int(score)
    return table


# Severity levels used for the v4 severity distance (calculator constants).
V4_LEVELS = {
    "AV": {"N": 0.0, "A": 0.1, "L": 0.2, "P": 0.3},
    "PR": {"N": 0.0, "L": 0.1, "H": 0.2},
    "UI": {"N": 0.0, "P": 0.1, "A": 0.2},
    "AC": {"L": 0.0, "H": 0.1},
    "AT": {"N": 0.0, "P": 0.1},
    "VC": {"H": 0.0, "L": 0.1, "N": 0.2},
    "VI": {"H": 0.0, "L": 0.1, "N": 0.2},
    "VA": {"H": 0.0, "L": 0.1, "N": 0.2},
    "SC": {"H": 0.1, "L": 0.2, "N": 0.3},
    "SI": {"S": 0.0, "H": 0.1, "L": 0.2, "N": 0.3},
    "SA": {"S": 0.0, "H": 0.1, "L": 0.2, "N": 0.3},
    "CR": {"H": 0.0, "M": 0.1, "L": 0.2},
    "IR": {"H": 0.0, "M": 0.1, "L": 0.2},
    "AR": {"H": 0.0, "M": 0.1, "L": 0.2},
}

# Highest-severity vectors of each class, in the calculator's order.
V4_MAX_VECTORS = {
    "eq1": {0: ["AV:N/PR:N/UI:N"], 1: ["AV:A/PR:N/UI:N", "AV:N/PR:L/UI:N", "AV:N/PR:N/UI:P"],
            2: ["AV:P/PR:N/UI:N", "AV:A/PR:L/UI:P"]},
    "eq2": {0: ["AC:L/AT:N"], 1: ["AC:H/AT:N", "AC:L/AT:P"]},
    "eq3eq6": {
        (0, 0): ["VC:H/VI:H/VA:H/CR:H/IR:H/AR:H"],
        (0, 1): ["VC:H/VI:H/VA:L/CR:M/IR:M/AR:H", "VC:H/VI:H/VA:H/CR:M/IR:M/AR:M"],
        (1, 0): ["VC:L/VI:H/VA:H/CR:H/IR:H/AR:H", "VC:H/VI:L/VA:H/CR:H/IR:H/AR:H"],
        (1, 1): ["VC:L/VI:H/VA:L/CR:H/IR:M/AR:H", "VC:L/VI:H/VA:H/CR:H/IR:M/AR:M",
                 "VC:H/VI:L/VA:H/CR:M/IR:H/AR:M", "VC:H/VI:L/VA:L/CR:M/IR:H/AR:H",
                 "VC:L/VI:L/VA:H/CR:H/IR:H/AR:M"],
        (2, 1): ["VC:L/VI:L/VA:L/CR:H/IR:H/AR:H"],
    },
    "eq4": {0: ["SC:H/SI:S/SA:S"], 1: ["SC:H/SI:H/SA:H"], 2: ["SC:L/SI:L/SA:L"]},
}

# Depth of each class in tenths (calculator's maximal severity per class).
V4_DEPTH = {
    "eq1": {0: 1, 1: 4, 2: 5},
    "eq2": {0: 1, 1: 2},
    "eq3eq6": {(0, 0): 7, (0, 1): 6, (1, 0): 8, (1, 1): 8, (2, 1): 10},
    "eq4": {0: 6, 1: 5, 2: 4},
}

# --------------------------------------------------------------------------
# SQL text helpers. Expressions are generated as Spark SQL text and parsed
# once per stage, which keeps plan construction cheap.
# --------------------------------------------------------------------------


def q(text: str) -> str:
    """A Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def num(value) -> str:
    """A Spark SQL numeric literal: DOUBLE for floats, BIGINT for ints."""
    if isinstance(value, float):
        return f"{value!r}D"
    return f"{int(value)}L"


def sql_map(mapping: dict) -> str:
    """A literal ``map(...)`` expression."""
    return "map(" + ", ".join(f"{q(str(k))}, {num(v)}" for k, v in mapping.items()) + ")"


def sql_in(values) -> str:
    return "(" + ", ".join(q(v) for v in values) + ")"


def _allowed_tokens(metrics: dict[str, tuple[str, ...]]) -> list[str]:
    return [f"{k}:{v}" for k, values in metrics.items() for v in values]


def family_sql(version: str) -> str:
    """4, 3 or 2 by the first of '4', '3', '2' the version text contains; else NULL."""
    return (
        f"CASE WHEN contains({version}, '4') THEN 4 WHEN contains({version}, '3') THEN 3"
        f" WHEN contains({version}, '2') THEN 2 END"
    )


def severity_sql(score10: str, family: str) -> str:
    """v2 bands LOW/MEDIUM/HIGH; v3 and v4 bands NONE/LOW/MEDIUM/HIGH/CRITICAL."""
    return (
        f"CASE WHEN {score10} IS NULL THEN NULL"
        f" WHEN {family} = 2 THEN CASE WHEN {score10} <= 39 THEN 'LOW' WHEN {score10} <= 69 THEN 'MEDIUM' ELSE 'HIGH' END"
        f" WHEN {score10} = 0 THEN 'NONE' WHEN {score10} <= 39 THEN 'LOW' WHEN {score10} <= 69 THEN 'MEDIUM'"
        f" WHEN {score10} <= 89 THEN 'HIGH' ELSE 'CRITICAL' END"
    )


# --------------------------------------------------------------------------
# Audit and parsing
# --------------------------------------------------------------------------


def audit_steps(vector: str, version: str, reason: str, metrics: str | None = None) -> list[tuple[str, str]]:
    """Add ``reason``: why ``vector`` cannot be scored under ``version``; NULL when it can.

    Tests, first failing wins: no_vector (NULL or ''), unknown_version (the
    text names none of 4, 3, 2), bad_prefix, bad_token (not a metric:value
    pair the version defines), duplicate_metric, missing_metric (a mandatory
    base metric absent). With ``metrics``, also add the vector's
    ``MAP<metric, value>`` for rows that pass (NULL otherwise).
    """
    p = f"__{reason}_"
    fam = family_sql(version)
    steps = [
        (p + "fam", fam),
        (p + "tokens", f"split(CASE WHEN ({fam}) = 2 THEN {vector} ELSE substring({vector}, 10) END, '/')"),
        (p + "keys", f"transform({p}tokens, t -> substring_index(t, ':', 1))"),
    ]

    def allowed(metrics_def):
        return f"forall({p}tokens, t -> t IN {sql_in(_allowed_tokens(metrics_def))})"

    def lacks(mandatory):
        return f"size(array_except(array{sql_in(mandatory)}, {p}keys)) > 0"

    f = p + "fam"
    sql = (
        f"CASE WHEN {vector} IS NULL OR {vector} = '' THEN 'no_vector'"
        f" WHEN {f} IS NULL THEN 'unknown_version'"
        f" WHEN CASE WHEN {f} = 4 THEN NOT startswith({vector}, 'CVSS:4.0/')"
        f" WHEN {f} = 3 THEN NOT (startswith({vector}, 'CVSS:3.0/') OR startswith({vector}, 'CVSS:3.1/'))"
        f" ELSE startswith({vector}, 'CVSS:') END THEN 'bad_prefix'"
        f" WHEN NOT CASE WHEN {f} = 4 THEN {allowed(V4_METRICS)} WHEN {f} = 3 THEN {allowed(V3_METRICS)}"
        f" ELSE {allowed(V2_METRICS)} END THEN 'bad_token'"
        f" WHEN size(array_distinct({p}keys)) < size({p}keys) THEN 'duplicate_metric'"
        f" WHEN CASE WHEN {f} = 4 THEN {lacks(V4_MANDATORY)} WHEN {f} = 3 THEN {lacks(V3_MANDATORY)}"
        f" ELSE {lacks(V2_MANDATORY)} END THEN 'missing_metric' END"
    )
    steps.append((reason, sql))
    if metrics:
        # The guard keeps map_from_arrays away from vectors with repeated metrics.
        steps.append((
            metrics,
            f"CASE WHEN {reason} IS NULL THEN map_from_arrays({p}keys,"
            f" transform({p}tokens, t -> substring(t, length(substring_index(t, ':', 1)) + 2))) END",
        ))
    return steps


def apply_steps(df: DataFrame, steps: list[tuple[str, str]]) -> DataFrame:
    """Add every (name, SQL) step in one projection and drop the temporary ``__`` columns.

    Later steps refer to earlier ones by name (lateral column aliases), so
    the whole chain is analysed once; Catalyst splits it into the stacked
    projections it needs, and each intermediate value is computed once.
    """
    out = df.selectExpr("*", *[f"{sql} AS `{name}`" for name, sql in steps])
    temporary = [name for name, _ in steps if name.startswith("__")]
    return out.drop(*temporary) if temporary else out


def with_vector_audit(df: DataFrame, vector: str, version: str, reason: str, metrics: str | None = None) -> DataFrame:
    """Add ``reason`` (and optionally ``metrics``) as ``audit_steps`` defines them."""
    return apply_steps(df, audit_steps(vector, version, reason, metrics))


# --------------------------------------------------------------------------
# v2 and v3 (SQL over a metric map column ``m``)
# --------------------------------------------------------------------------


def cvss2_base10_sql(m: str) -> str:
    """v2.0 base score in tenths, exact: weights held as integer thousandths."""
    av = f"{sql_map({'L': 395, 'A': 646, 'N': 1000})}[{m}['AV']]"
    ac = f"{sql_map({'H': 350, 'M': 610, 'L': 710})}[{m}['AC']]"
    au = f"{sql_map({'M': 450, 'S': 560, 'N': 704})}[{m}['Au']]"
    cia = sql_map({"N": 0, "P": 275, "C": 660})
    untouched = " * ".join(f"(1000L - {cia}[{m}['{k}']])" for k in ("C", "I", "A"))
    impact = f"(1041L * (1000000000L - {untouched}))"  # impact * 1e11
    # (0.6*impact + 0.4*20*AV*AC*Au - 1.5) scaled by 1e12, then * 1.176 -> 1e15.
    inner = f"(6L * {impact} + 8000L * {av} * {ac} * {au} - 1500000000000L)"
    rounded = f"(({inner}) * 1176L + 50000000000000L) div 100000000000000L"
    return f"CASE WHEN {m} IS NULL THEN NULL WHEN {impact} = 0 THEN 0L ELSE {rounded} END"


def _temporal_product_sql(m: str, weights: dict) -> str:
    return " * ".join(f"coalesce({sql_map(w)}[{m}['{k}']], 100L)" for k, w in weights.items())


def cvss2_temporal10_sql(m: str, base10: str) -> str:
    """v2.0 temporal score in tenths: round half up of base * E * RL * RC."""
    return f"({base10} * {_temporal_product_sql(m, V2_TEMPORAL_WEIGHTS)} + 500000L) div 1000000L"


def cvss3_base10_sql(m: str) -> str:
    """v3.x base score in tenths (v3.1 equations and Appendix A Roundup)."""
    changed = f"({m}['S'] = 'C')"
    av = f"{sql_map({'N': 0.85, 'A': 0.62, 'L': 0.55, 'P': 0.2})}[{m}['AV']]"
    ac = f"{sql_map({'L': 0.77, 'H': 0.44})}[{m}['AC']]"
    pr = (
        f"(CASE WHEN {changed} THEN {sql_map({'N': 0.85, 'L': 0.68, 'H': 0.5})}"
        f" ELSE {sql_map({'N': 0.85, 'L': 0.62, 'H': 0.27})} END)[{m}['PR']]"
    )
    ui = f"{sql_map({'N': 0.85, 'R': 0.62})}[{m}['UI']]"
    cia = sql_map({"H": 0.56, "L": 0.22, "N": 0.0})
    iss = "(1.0D - " + " * ".join(f"(1.0D - {cia}[{m}['{k}']])" for k in ("C", "I", "A")) + ")"
    impact = (
        f"(CASE WHEN {changed} THEN 7.52D * ({iss} - 0.029D) - 3.25D * pow({iss} - 0.02D, 15.0D)"
        f" ELSE 6.42D * {iss} END)"
    )
    exploitability = f"(8.22D * {av} * {ac} * {pr} * {ui})"
    total = (
        f"(CASE WHEN {changed} THEN least(1.08D * ({impact} + {exploitability}), 10.0D)"
        f" ELSE least({impact} + {exploitability}, 10.0D) END)"
    )
    roundup = f"(CAST(round({total} * 100000.0D) AS BIGINT) + 9999L) div 10000L"
    return f"CASE WHEN {m} IS NULL THEN NULL WHEN {impact} <= 0 THEN 0L ELSE {roundup} END"


def cvss3_temporal10_sql(m: str, base10: str) -> str:
    """v3.x temporal score in tenths: exact Roundup of base * E * RL * RC."""
    return f"({base10} * {_temporal_product_sql(m, V3_TEMPORAL_WEIGHTS)} + 999999L) div 1000000L"


# --------------------------------------------------------------------------
# v4
# --------------------------------------------------------------------------


def _max_vector_levels(vector: str) -> dict[str, float]:
    pairs = [tok.split(":") for tok in vector.split("/")]
    return {k: V4_LEVELS[k][v] for k, v in pairs}


def _group_distance_sql(level: dict[str, str], metrics: list[str], candidates: list[str]) -> str:
    """Severity distance of a group from its first dominating max vector.

    Per-metric differences are summed in the calculator's order; when no
    candidate dominates, the calculator keeps the last one it tried.
    """
    branches = []
    total = None
    for candidate in candidates:
        levels = _max_vector_levels(candidate)
        diffs = [f"({level[k]} - {num(levels[k])})" for k in metrics]
        total = " + ".join(diffs)
        dominated = " AND ".join(f"{d} >= 0.0D" for d in diffs)
        branches.append(f"WHEN {dominated} THEN {total}")
    return "CASE " + " ".join(branches) + f" ELSE {total} END"


def _by_class_sql(class_col: str, per_class: dict) -> str:
    parts = " ".join(
        f"WHEN {class_col} = {k} THEN {v if isinstance(v, str) else num(v)}" for k, v in per_class.items()
    )
    return f"CASE {parts} END"


def v4_macrovector_context() -> list[tuple | None]:
    """Per macrovector (dense index of EQ1..EQ6), its score and next lower scores.

    Index = EQ1*108 + EQ2*54 + EQ3*18 + EQ4*6 + EQ5*2 + EQ6. Each entry is
    (value, low1, low2, low36, low4, low5) in tenths, None where the class or
    a lower class does not exist. The EQ3/EQ6 lower class of 00 is the higher
    of 01 and 10; 01 and 10 step to 11, and 11 to 21.
    """
    table = v4_macrovector_scores()

    def get(*digits):
        return table.get("".join(str(x) for x in digits))

    out: list[tuple | None] = []
    for e1, e2, e3, e4, e5, e6 in (
        (a, b, c, d, e, f)
        for a in range(3) for b in range(2) for c in range(3) for d in range(3) for e in range(3) for f in range(2)
    ):
        value = get(e1, e2, e3, e4, e5, e6)
        if value is None:
            out.append(None)
            continue
        if (e3, e6) == (0, 0):
            lows = [x for x in (get(e1, e2, 0, e4, e5, 1), get(e1, e2, 1, e4, e5, 0)) if x is not None]
            low36 = max(lows) if lows else None
        elif (e3, e6) in ((0, 1), (1, 1)):
            low36 = get(e1, e2, e3 + 1, e4, e5, e6)
        elif (e3, e6) == (1, 0):
            low36 = get(e1, e2, e3, e4, e5, e6 + 1)
        else:
            low36 = None
        out.append((value, get(e1 + 1, e2, e3, e4, e5, e6), get(e1, e2 + 1, e3, e4, e5, e6), low36,
                    get(e1, e2, e3, e4 + 1, e5, e6), get(e1, e2, e3, e4, e5 + 1, e6)))
    return out


def _v4_macro_array_sql() -> str:
    fields = ("value", "low1", "low2", "low36", "low4", "low5")

    def cell(x):
        return "CAST(NULL AS DOUBLE)" if x is None else num(x / 10.0)

    items = []
    for entry in v4_macrovector_context():
        values = entry if entry is not None else (None,) * 6
        items.append("named_struct(" + ", ".join(f"'{f}', {cell(v)}" for f, v in zip(fields, values)) + ")")
    return "array(" + ", ".join(items) + ")"


_V4_NAMES = ["AV", "AC", "AT", "PR", "UI", "VC", "VI", "VA", "SC", "SI", "SA"]


def cvss4_steps(map_col: str, out_col: str) -> list[tuple[str, str]]:
    """Add ``out_col``: the v4.0 score in tenths of the metric map in ``map_col``.

    Modified metrics override base ones unless X; E defaults to A and CR, IR,
    AR to H; 0 when all six impact metrics are N. The work is staged over a
    few projections so that each intermediate value is computed once per row.
    """
    p = f"__{out_col}_"
    m = map_col

    # Stage 1: effective metric values.
    eff = {}
    for k in _V4_NAMES:
        eff[p + k] = f"CASE WHEN {m}['M{k}'] IS NOT NULL AND {m}['M{k}'] <> 'X' THEN {m}['M{k}'] ELSE {m}['{k}'] END"
    for k, default in (("CR", "H"), ("IR", "H"), ("AR", "H"), ("E", "A")):
        eff[p + k] = f"CASE WHEN {m}['{k}'] IS NULL OR {m}['{k}'] = 'X' THEN '{default}' ELSE {m}['{k}'] END"
    eff[p + "MSI"] = f"{m}['MSI']"
    eff[p + "MSA"] = f"{m}['MSA']"
    steps = list(eff.items())
    e = {k: p + k for k in _V4_NAMES + ["CR", "IR", "AR", "E", "MSI", "MSA"]}

    # Stage 2: equivalence classes and severity levels.
    any_n = f"({e['AV']} = 'N' OR {e['PR']} = 'N' OR {e['UI']} = 'N')"
    all_n = f"({e['AV']} = 'N' AND {e['PR']} = 'N' AND {e['UI']} = 'N')"
    vc_h, vi_h, va_h = (f"({e[k]} = 'H')" for k in ("VC", "VI", "VA"))
    stage2 = {
        p + "eq1": f"CASE WHEN {all_n} THEN 0 WHEN {any_n} AND {e['AV']} <> 'P' THEN 1 ELSE 2 END",
        p + "eq2": f"CASE WHEN {e['AC']} = 'L' AND {e['AT']} = 'N' THEN 0 ELSE 1 END",
        p + "eq3": f"CASE WHEN {vc_h} AND {vi_h} THEN 0 WHEN {vc_h} OR {vi_h} OR {va_h} THEN 1 ELSE 2 END",
        p + "eq4": f"CASE WHEN {e['MSI']} = 'S' OR {e['MSA']} = 'S' THEN 0"
        f" WHEN {e['SC']} = 'H' OR {e['SI']} = 'H' OR {e['SA']} = 'H' THEN 1 ELSE 2 END",
        p + "eq5": f"CASE {e['E']} WHEN 'A' THEN 0 WHEN 'P' THEN 1 WHEN 'U' THEN 2 END",
        p + "eq6": f"CASE WHEN ({e['CR']} = 'H' AND {vc_h}) OR ({e['IR']} = 'H' AND {vi_h})"
        f" OR ({e['AR']} = 'H' AND {va_h}) THEN 0 ELSE 1 END",
        p + "zero": " AND ".join(f"{e[k]} = 'N'" for k in ("VC", "VI", "VA", "SC", "SI", "SA")),
    }
    for k in V4_LEVELS:
        stage2[p + "lv_" + k] = f"{sql_map(V4_LEVELS[k])}[{e[k]}]"
    steps += list(stage2.items())
    eq1, eq2, eq3, eq4, eq5, eq6 = (f"{p}eq{i}" for i in range(1, 7))
    level = {k: p + "lv_" + k for k in V4_LEVELS}

    # Stage 3: macrovector score and next lower scores (one indexed lookup),
    # severity distances and class depths.
    eq36 = f"({eq3} * 10 + {eq6})"
    index = f"({eq1} * 108 + {eq2} * 54 + {eq3} * 18 + {eq4} * 6 + {eq5} * 2 + {eq6} + 1)"
    steps.append((p + "macro", f"element_at({_v4_macro_array_sql()}, {index})"))
    stage3 = {
        p + "value": f"{p}macro.value",
        p + "low1": f"{p}macro.low1",
        p + "low2": f"{p}macro.low2",
        p + "low36": f"{p}macro.low36",
        p + "low4": f"{p}macro.low4",
        p + "low5": f"{p}macro.low5",
        p + "d1": _by_class_sql(eq1, {c: _group_distance_sql(level, ["AV", "PR", "UI"], v)
                                      for c, v in V4_MAX_VECTORS["eq1"].items()}),
        p + "d2": _by_class_sql(eq2, {c: _group_distance_sql(level, ["AC", "AT"], v)
                                      for c, v in V4_MAX_VECTORS["eq2"].items()}),
        p + "d36": _by_class_sql(eq36, {a * 10 + b: _group_distance_sql(level, ["VC", "VI", "VA", "CR", "IR", "AR"], v)
                                        for (a, b), v in V4_MAX_VECTORS["eq3eq6"].items()}),
        p + "d4": _by_class_sql(eq4, {c: _group_distance_sql(level, ["SC", "SI", "SA"], v)
                                      for c, v in V4_MAX_VECTORS["eq4"].items()}),
        p + "depth1": f"{_by_class_sql(eq1, V4_DEPTH['eq1'])} * 0.1D",
        p + "depth2": f"{_by_class_sql(eq2, V4_DEPTH['eq2'])} * 0.1D",
        p + "depth36": f"{_by_class_sql(eq36, {a * 10 + b: d for (a, b), d in V4_DEPTH['eq3eq6'].items()})} * 0.1D",
        p + "depth4": f"{_by_class_sql(eq4, V4_DEPTH['eq4'])} * 0.1D",
    }
    steps += list(stage3.items())
    c = {k.removeprefix(p): k for k in stage3}
    value = c["value"]

    # Stage 4: proportional distances, their mean, clamp and round.
    def part(low: str, dist: str, depth: str) -> str:
        return f"CASE WHEN {low} IS NOT NULL THEN ({value} - {low}) * ({dist} / {depth}) ELSE 0.0D END"

    def exists(low: str) -> str:
        return f"CASE WHEN {low} IS NOT NULL THEN 1 ELSE 0 END"

    part5 = f"CASE WHEN {c['low5']} IS NOT NULL THEN ({value} - {c['low5']}) * 0.0D ELSE 0.0D END"
    parts = " + ".join([
        part(c["low1"], c["d1"], c["depth1"]),
        part(c["low2"], c["d2"], c["depth2"]),
        part(c["low36"], c["d36"], c["depth36"]),
        part(c["low4"], c["d4"], c["depth4"]),
        part5,
    ])
    count = " + ".join(exists(c[k]) for k in ("low1", "low2", "low36", "low4", "low5"))
    steps += [(p + "parts", parts), (p + "count", count)]
    mean = f"(CASE WHEN {p}count = 0 THEN 0.0D ELSE {p}parts / {p}count END)"
    adjusted = f"least(greatest({value} - {mean}, 0.0D), 10.0D)"
    # A tie may come out a little low in doubles. Exact results that are no tie
    # differ from one by more than 1e-6, so this moves ties only.
    steps.append((
        out_col,
        f"CASE WHEN {m} IS NULL OR {value} IS NULL THEN NULL WHEN {p}zero THEN 0L"
        f" ELSE CAST(floor({adjusted} * 10.0D + 0.5D + 1e-9D) AS BIGINT) END",
    ))
    return steps


# --------------------------------------------------------------------------
# Dispatch
# --------------------------------------------------------------------------


def with_vector_scores(
    df: DataFrame, vector: str, version: str, out_prefix: str, temporal: bool
) -> DataFrame:
    """Score ``vector`` with the CVSS version its ``version`` text names.

    Adds ``<out_prefix>reason`` (why it cannot be scored, NULL if it can),
    ``<out_prefix>score`` (one decimal) and ``<out_prefix>severity``. With
    ``temporal`` the v2 and v3 temporal equations are applied to the E, RL
    and RC metrics of the vector; v4 always scores the whole vector. Rows
    that fail get NULL score and severity; nothing fails the job.
    """
    p = f"__{out_prefix}"
    fam, m = p + "family", p + "m"
    steps = audit_steps(vector, version, out_prefix + "reason", metrics=m)
    steps += [
        (fam, family_sql(version)),
        (p + "m4", f"CASE WHEN {fam} = 4 THEN {m} END"),
        (p + "m3", f"CASE WHEN {fam} = 3 THEN {m} END"),
        (p + "m2", f"CASE WHEN {fam} = 2 THEN {m} END"),
    ]
    steps += cvss4_steps(p + "m4", p + "s4")
    steps += [(p + "b3", cvss3_base10_sql(p + "m3")), (p + "b2", cvss2_base10_sql(p + "m2"))]
    if temporal:
        s3 = cvss3_temporal10_sql(p + "m3", p + "b3")
        s2 = cvss2_temporal10_sql(p + "m2", p + "b2")
    else:
        s3, s2 = p + "b3", p + "b2"
    steps += [
        (p + "score10", f"CASE WHEN {fam} = 4 THEN {p}s4 WHEN {fam} = 3 THEN {s3} WHEN {fam} = 2 THEN {s2} END"),
        (out_prefix + "score", f"CAST({p}score10 AS DOUBLE) / 10.0D"),
        (out_prefix + "severity", severity_sql(p + "score10", fam)),
    ]
    return apply_steps(df, steps)


def idiv_col(a, b: int):
    """Integer division of an integral column by a literal (SQL ``div``)."""
    from pyspark.sql import functions as F

    return F.call_function("div", a, F.lit(b).cast("bigint"))


def with_both_scores(df: DataFrame, vector: str, version: str) -> DataFrame:
    """Score ``vector`` as a base vector and as a temporal vector in one pass.

    Adds ``base_reason``, ``base_score``, ``base_severity`` (base equations)
    and ``temporal_score``, ``temporal_severity`` (v2 and v3 temporal
    equations over the vector's own E, RL and RC; v4 scores the whole
    vector either way). The audit and the v4 work are shared.
    """
    p = "__both_"
    fam, m = p + "family", p + "m"
    steps = audit_steps(vector, version, "base_reason", metrics=m)
    steps += [
        (fam, family_sql(version)),
        (p + "m4", f"CASE WHEN {fam} = 4 THEN {m} END"),
        (p + "m3", f"CASE WHEN {fam} = 3 THEN {m} END"),
        (p + "m2", f"CASE WHEN {fam} = 2 THEN {m} END"),
    ]
    steps += cvss4_steps(p + "m4", p + "s4")
    steps += [(p + "b3", cvss3_base10_sql(p + "m3")), (p + "b2", cvss2_base10_sql(p + "m2"))]
    t3 = cvss3_temporal10_sql(p + "m3", p + "b3")
    t2 = cvss2_temporal10_sql(p + "m2", p + "b2")
    steps += [
        (p + "base10", f"CASE WHEN {fam} = 4 THEN {p}s4 WHEN {fam} = 3 THEN {p}b3 WHEN {fam} = 2 THEN {p}b2 END"),
        (p + "temporal10", f"CASE WHEN {fam} = 4 THEN {p}s4 WHEN {fam} = 3 THEN {t3} WHEN {fam} = 2 THEN {t2} END"),
        ("base_score", f"CAST({p}base10 AS DOUBLE) / 10.0D"),
        ("base_severity", severity_sql(p + "base10", fam)),
        ("temporal_score", f"CAST({p}temporal10 AS DOUBLE) / 10.0D"),
        ("temporal_severity", severity_sql(p + "temporal10", fam)),
    ]
    return apply_steps(df, steps)

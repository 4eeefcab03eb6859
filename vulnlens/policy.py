"""Scoring policy: which signals count, their cut-offs and the EPSS threshold.

``Policy()`` follows the documented intent of the rescoring method.
``Policy(as_coded=True)`` reproduces the historical behaviour of the original
daily job, defects included, so the two can be compared side by side:

* the patch flag was held as text, so an official fix was never recognised;
* any catalog row counted as "has a reference", so Unavailable never occurred;
* supplier exploit metrics were removed by deleting the characters ``E:``;
* NVD v4.0 metrics were looked up under a key NVD does not use;
* only the exact status text ``REJECTED`` counted as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The ten exploit signals, in the order they are counted.
SIGNALS: tuple[str, ...] = (
    "KEV",
    "Ransomware_Affiliation",
    "EPSS_Above_Threshold",
    "ExploitDB",
    "Metasploit_Module",
    "POC_In_Github",
    "Google_Project_Zero",
    "Nuclei",
    "Vulncheck_KEV",
    "Mitre_PacketStorm",
)

# NVD statuses that mean the record still awaits analysis.
PENDING_STATUSES: tuple[str, ...] = ("Received", "Awaiting Analysis", "Undergoing Analysis")


@dataclass(frozen=True)
class Policy:
    """Parameters of the temporal rescoring rules."""

    epss_threshold: float = 0.4
    # Upper bounds (inclusive) of the signal count for E:P/POC and E:F; above is E:H.
    v3_poc_max: int = 3
    v3_functional_max: int = 6
    # Upper bound (inclusive) of the signal count for v4 E:P; above is E:A.
    v4_poc_max: int = 4
    signals: tuple[str, ...] = field(default=SIGNALS)
    as_coded: bool = False


DEFAULT_POLICY = Policy()
AS_CODED_POLICY = Policy(as_coded=True)

"""vulnlens: CVE catalog reconciliation and exploit-aware CVSS rescoring on Spark.

The library turns landed vulnerability catalogs (NVD API pulls, a MITRE CVE
record checkout) and exploit-intelligence feeds into one report per CVE id
with base and temporal CVSS scores recomputed from the exploit evidence.
Everything is expressed as DataFrame plans so Catalyst can prune, push down
and pipeline the work.
"""

from vulnlens.policy import Policy, DEFAULT_POLICY, AS_CODED_POLICY

__all__ = ["Policy", "DEFAULT_POLICY", "AS_CODED_POLICY"]
__version__ = "0.1.0"

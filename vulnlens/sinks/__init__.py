"""Writers of dated snapshots, audits and reports."""

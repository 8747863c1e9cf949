"""Reading raw exports under fixed schemas, auditing them, and writing snapshots."""

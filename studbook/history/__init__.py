"""Analysis of snapshots over time, and maintenance of the history table."""

"""Data quality: test violation reports, validation of incoming records, and data profiling."""

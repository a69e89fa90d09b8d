"""Spark pipeline that builds tested reporting tables from daily dog-breed catalogue snapshots."""

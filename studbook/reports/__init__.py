"""Reports and dashboard metrics, computed from the gold tables or from sketches of the history."""

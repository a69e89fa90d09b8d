"""Jobs that validate landed responses, export them and load them into the raw table."""

"""Jobs that compose operators to write stages, table exports and reports to an output directory."""

"""Readers and writers for loaded tables, CSV deliveries, rate and boundary files, stage tables and exports."""

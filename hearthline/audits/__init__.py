"""Data quality audits: delivered files, missing values, and the rows each step removed or flagged."""

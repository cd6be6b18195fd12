"""Source tables for dashboards and area reports, built from outlier-trimmed sales and untrimmed listings."""

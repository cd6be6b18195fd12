SELECT * FROM trimmed_months

"""Market analysis of prices, speed, supply and rates, using cleaned records with outliers retained."""

"""Models of price, days on market and bidding trained on historical sales, plus clustering of local markets."""

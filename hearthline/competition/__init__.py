"""Competitive analysis of agents and offices: market rankings, deal networks and entity resolution."""

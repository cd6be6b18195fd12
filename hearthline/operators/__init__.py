"""Reusable DataFrame transformations, including cleaning rules, spatial joins and exact quantiles."""

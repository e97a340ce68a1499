"""Composite jobs of the funnel, each a function of (spark, base folder)."""

"""Relational, aggregate, ordering, sampling, cleaning and profiling operators."""

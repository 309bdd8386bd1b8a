"""Batch jobs that combine operators, models and sources, validate inputs and write outputs."""

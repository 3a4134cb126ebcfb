"""Batch jobs that combine operators and write warehouse tables."""

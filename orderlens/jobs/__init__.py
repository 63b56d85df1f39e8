"""Batch jobs that publish tables and models to an output folder."""

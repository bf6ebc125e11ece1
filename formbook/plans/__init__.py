"""Batch jobs and reports built from the sources, operators and models."""

"""Batch jobs: read input tables, write layer tables, return results as DataFrames."""

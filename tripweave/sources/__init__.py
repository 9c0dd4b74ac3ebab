"""Inputs and outputs: Parquet datasets, zipped CSV feeds and a synthetic feed."""

"""Batch jobs that load data from the raw zone into the processed zone and the serving layer."""

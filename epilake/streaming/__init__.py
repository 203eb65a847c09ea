"""Incremental jobs that keep persisted tables up to date as rows arrive."""

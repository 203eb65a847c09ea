"""Data quality checks that report errors in the feeds and the resulting data loss."""

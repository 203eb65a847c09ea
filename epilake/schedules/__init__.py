"""Queries over tumbling window schedules and their run history."""

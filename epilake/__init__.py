"""Public-health reporting on Spark: from source files to serving tables and reports."""

__version__ = "0.1.0"

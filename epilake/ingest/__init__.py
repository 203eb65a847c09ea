"""Jobs that ingest published and uploaded files into the raw zone."""

"""Jobs that read, validate, convert and store: sinks, catalog tables and the
daily, range, full-history and feed ingestion jobs."""

"""DataFrame operators: analytics, checks, ingest and table maintenance."""

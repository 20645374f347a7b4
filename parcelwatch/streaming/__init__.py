"""Structured Streaming versions of the rule, the dashboards and the event-log ingest."""

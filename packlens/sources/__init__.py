"""Readers of the telemetry store dump, the gateway feed and the current-limit table."""

"""Streaming operators: micro-batch jobs backed by state tables, and state store implementations."""

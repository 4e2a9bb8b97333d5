"""Batch reports, audits, graph analyses and models over captured topics."""

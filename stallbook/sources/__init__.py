"""Readers for landed responses, run logs and cost files."""

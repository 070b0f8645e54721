"""Dashboard and audit reports.

Each takes a `TableReader`: a `Warehouse`, or a `LandingTableReader` to report directly from raw inputs.
"""

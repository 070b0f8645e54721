"""Warehouse tables: schemas, merge logic and publishing to dashboard databases."""

from stallbook.warehouse.store import Warehouse

__all__ = ["Warehouse"]

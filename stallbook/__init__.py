"""Stallbook: a Spark warehouse for stores that sell on several online marketplaces."""

__version__ = "0.3.0"

"""Business rules implemented as DataFrame transformations. Nothing in this package writes tables."""

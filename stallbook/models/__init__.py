"""Lightweight ML models over warehouse data, each trained and evaluated on a time-based split."""

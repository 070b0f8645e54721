"""Relational operators that stay parallel under key skew."""

"""Fetch marketplace API responses for many stores in parallel and write them to the landing zone."""

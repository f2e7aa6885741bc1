"""Structured Streaming versions of the district, rating and mail jobs."""

"""Reusable DataFrame transformations for composing queries and jobs."""

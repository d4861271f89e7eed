"""Reusable DataFrame transformations for loads, reports and streams."""

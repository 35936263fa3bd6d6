"""Reusable DataFrame transformations shared by the loads, reports, streams and models."""

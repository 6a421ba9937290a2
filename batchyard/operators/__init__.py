"""Reusable DataFrame transformations for building jobs. None assumes a uniform key distribution."""

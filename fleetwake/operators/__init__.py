"""Reusable DataFrame transformations that avoid data skew by spreading hot keys across tasks."""

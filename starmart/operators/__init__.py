"""Reusable table operators built from DataFrame operations."""

"""Reusable DataFrame transformations, independent of file I/O and job definitions."""

"""Batch jobs that maintain stored tables.

Each job takes an input path and an ``output`` directory, and returns the stored data or a report on it. Rerunning
with the same ``output`` resumes or overwrites the previous run. The default is a new shared directory.
"""

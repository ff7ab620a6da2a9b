"""Test data, comparison helpers, and single-process reference implementations of the jobs."""

"""Test helpers: input builders, result assertions and reference implementations of the jobs."""

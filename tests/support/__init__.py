"""Test helpers: input builders, result assertions, and serial reference implementations of jobs."""

"""Shared test utilities: synthetic data, pure-Python reference implementations of the jobs, and assertion helpers."""

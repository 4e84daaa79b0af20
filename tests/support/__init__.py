"""Brute-force reference implementations of the jobs, and test data builders."""

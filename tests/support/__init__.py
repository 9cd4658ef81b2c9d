"""Test data builders and brute-force reference implementations of the jobs in pure Python."""

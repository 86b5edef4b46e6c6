"""Test helpers: synthetic input data, brute-force reference implementations and result comparisons."""

"""Tests of the periodica library."""

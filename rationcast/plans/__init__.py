"""Batch jobs that apply the operators and publish the results to the given paths."""

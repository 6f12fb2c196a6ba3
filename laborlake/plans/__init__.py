"""Batch jobs that read from the given locations, apply operators and publish the results."""

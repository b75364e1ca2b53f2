"""Readers and writers for text reports, models and versioned tables."""

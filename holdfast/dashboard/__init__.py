"""Measures and page datasets for the retention dashboard."""

"""Data sources and sinks: folders, CSV files, databases, published stores and synthetic data."""

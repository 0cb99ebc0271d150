"""Readers and writers for input tables, CSV files, output directories and incrementally updated tables."""

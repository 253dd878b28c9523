"""Readers and writers for raw dumps, CSV, input tables and versioned output tables."""

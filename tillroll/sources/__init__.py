"""Utilities for reading input tables and saving results."""

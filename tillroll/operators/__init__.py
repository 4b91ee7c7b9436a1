"""Reusable ``DataFrame -> DataFrame`` operators that stay parallel under key skew."""

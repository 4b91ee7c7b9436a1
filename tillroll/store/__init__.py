"""Auditing, cleaning and revenue reporting for the store's manually maintained sales export."""

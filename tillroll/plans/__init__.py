"""End-to-end pipelines that validate inputs, write reports and resume after an interruption."""

"""Whole jobs over folders of tables and batches of saved requests."""

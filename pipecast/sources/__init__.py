"""Typed source readers and the table store that publishes model results."""

"""Readers of the raw inputs (dump, clickstream, category lists) and of saved graphs."""

"""Readers of landing files and the table store the layers are written to."""

"""Readers for input tables, export folders and the outputs of previous runs."""

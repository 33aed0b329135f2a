"""Streaming jobs that update stored tables as readings and exports arrive."""

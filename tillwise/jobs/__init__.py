"""Batch job entry points. Each takes paths, writes its output and returns a summary report."""

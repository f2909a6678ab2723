"""Column expressions, and the small array routines that run inside tasks."""

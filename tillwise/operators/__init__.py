"""DataFrame transformations for retail analytics, independent of storage paths."""

"""Generic table operators of the loader, all built on the DataFrame API."""

"""Readers with declared schemas, and the storage helpers jobs write through."""

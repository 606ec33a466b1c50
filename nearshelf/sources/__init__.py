"""Input table definitions, output writers and shared storage utilities."""

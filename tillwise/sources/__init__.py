"""sources of tillwise."""

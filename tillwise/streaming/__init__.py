"""streaming of tillwise."""

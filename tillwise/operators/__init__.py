"""operators of tillwise."""

"""functions of tillwise."""

"""plans of tillwise."""

"""Models learned from the archives. Each is deterministic for a given input."""

"""Column functions: calendar parts, reading checks, hold-out split, network forward pass."""

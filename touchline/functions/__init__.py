"""Column-level helpers: every function returns a ``Column`` expression."""

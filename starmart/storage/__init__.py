"""Storage layer: namespaces, tables with atomic commits, and scratch space."""

"""File-based tables with atomic commits."""

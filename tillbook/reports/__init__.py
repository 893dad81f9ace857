"""Business reports over documents and line tables."""

"""Column expressions for wiki markup and the saved-state text forms."""

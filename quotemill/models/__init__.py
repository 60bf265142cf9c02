"""Models trained on the quotes. State that scales with vocabulary size is kept in tables."""

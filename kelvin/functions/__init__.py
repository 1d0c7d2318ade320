"""Column expressions and user-function plumbing."""

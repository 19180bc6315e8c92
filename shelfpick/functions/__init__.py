"""Column expressions, and NumPy helpers that process a batch of vectors inside a task."""

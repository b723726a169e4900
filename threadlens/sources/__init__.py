"""Reading and writing the forum tables."""

"""Data sources: landing files, the landing archive and the input tables."""

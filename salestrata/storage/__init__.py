"""Storage layer: versioned tables, catalog registration and the shared work folder."""

"""Table schemas, readers and the versioned store layout."""

"""Report and summary plans over the store tables."""

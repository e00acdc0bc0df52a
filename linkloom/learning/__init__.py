"""Models trained on the link graph."""

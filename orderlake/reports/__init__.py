"""Sales reports built on the order table."""

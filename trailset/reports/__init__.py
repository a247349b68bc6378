"""Read-only reports on inputs, histories, labels and products."""

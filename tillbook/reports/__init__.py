"""Read-only reports computed from the retail tables."""

"""Model dependencies and warehouse publishing."""

"""Column expressions for timestamps, JSON, units and statistics."""

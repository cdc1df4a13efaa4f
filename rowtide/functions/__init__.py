"""Column expressions: value conversions and JSON helpers (all JVM-side)."""

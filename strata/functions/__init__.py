"""Column-level helpers: number cleaning, seeded hash draws, text expressions."""

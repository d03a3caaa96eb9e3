"""Column expressions: parsing, canonicalisation, coding and distributions."""

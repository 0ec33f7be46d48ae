"""Table readers, text-line parsers and seeded generators."""

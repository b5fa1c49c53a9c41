"""Column expressions that encode the archive's parsing rules."""

"""Column expressions (token splitting, strict integer parsing, UTF-8) and size checks."""

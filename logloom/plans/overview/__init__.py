"""Reports that combine multiple feeds."""

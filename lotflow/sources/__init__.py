"""Reading the six stage tables, the lookups and uploaded files."""

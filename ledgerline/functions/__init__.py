"""Column expressions shared by the jobs. Every function takes and returns Columns."""

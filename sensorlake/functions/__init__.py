"""Column expressions shared by the jobs (JSON coercion, time conversion)."""

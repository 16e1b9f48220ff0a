"""Column expressions shared by the reports; all built-in, so they stay in codegen."""

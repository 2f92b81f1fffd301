"""Column expressions shared by the reports; all are built-in Spark functions."""

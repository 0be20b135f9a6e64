"""Reading and writing: lake tables, text lines, CSV, JSON Lines and JDBC."""

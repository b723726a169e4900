"""Jobs over a folder of tables, and the report refresh entry point."""

"""Non-destructive writers for files, tables and document collections."""

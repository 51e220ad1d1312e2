"""Schema definitions, and readers and writers for files, table directories and databases."""

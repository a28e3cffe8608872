"""Writers for job outputs: text files, console, relational tables, search indexes and key-value hashes."""

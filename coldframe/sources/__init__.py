"""Storage layer: table schemas, the file-based store, scratch space and relational databases."""

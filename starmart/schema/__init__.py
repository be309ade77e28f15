"""Schema definitions for every table: columns, types, keys, length limits and foreign keys."""

"""Sources: the parsed input tables, JSON landing files, and the typed staging step."""

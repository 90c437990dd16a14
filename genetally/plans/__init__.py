"""Jobs: each reads the input tables of a folder and runs one workflow step or target."""

"""Jobs: each reads the six tables from a folder and runs one report end to end."""

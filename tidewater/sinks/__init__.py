"""Writers: console, files and tables, topics, databases and key-value hashes."""

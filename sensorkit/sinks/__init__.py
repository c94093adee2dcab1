"""Writers: CSV folders, key-value hashes, search indexes, JDBC tables, topics and the console."""

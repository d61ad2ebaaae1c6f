"""Input and output table definitions, with their readers and writers."""

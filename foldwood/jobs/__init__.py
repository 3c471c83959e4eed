"""End-to-end batch jobs. A job's ``source`` is a directory of text files or a table of their lines."""

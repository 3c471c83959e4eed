"""Readers and writers.

Raw text is represented as a DataFrame of ``(file_id, line_no, line_text)``, whether it is read from
Parquet or directly from a folder with ``text_files.read_lines``. Parsers add a ``status`` to each
line instead of failing on malformed input.
"""

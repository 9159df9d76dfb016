"""Operators that turn a raw text corpus into training data for language models.

Each operator reads only the columns it requires, so extra input columns never collide with its internal ones.

Documents may contain invalid UTF-8. Character-based operators decode invalid bytes as the replacement character;
byte-based operators (substring deduplication, SimHash and line hashing) process the raw bytes.
"""

"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with its own general interface; ``jobs`` has
an entry point ``(spark, tables_dir)`` for each of them."""

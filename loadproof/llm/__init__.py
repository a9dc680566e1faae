"""Operators that prepare a text corpus for training language models. See `loadproof.llm.jobs` for usage examples.

Nothing else in the library depends on this subpackage. Its operators share these conventions:

- Ids are integers. Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Texts are never truncated. Empty input produces an empty result.
- Operators read only the specified columns. Columns added to the input overwrite existing columns of the
  same name, and all other columns pass through.
- Intermediate tables and files are stored under ``spark.checkpoint.dir``, so jobs survive executor loss.
"""

"""Text corpus preprocessing for language model training.

Nothing else in the library imports this subpackage. Its operators share these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Operators that add columns overwrite input columns with the same names and preserve all others.
- IDs may be null or duplicated. Unless documented otherwise, each input row produces one output row.
"""

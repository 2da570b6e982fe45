"""Text corpus preparation for language models: filtering, deduplication, mixing and tokenization.

The operators take and return DataFrames. A documents table has an integer ``doc_id`` column and a
``text`` column. These conventions apply unless an operator documents otherwise:

* Null text is treated as an empty string, and text is never truncated.
* Invalid UTF-8 bytes are decoded as U+FFFD in character-level operations.
* Empty input produces an empty result with the usual schema.
* Extra columns never affect the result. Columns added by an operator overwrite input columns with
  the same names. Filtering operators return the input columns unchanged.
"""

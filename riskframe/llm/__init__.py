"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, every operator follows these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Ids may be null or duplicated; every input row gets its own result.
- Empty input produces an empty result with the usual output schema.
- An output column overwrites an input column of the same name; other columns are unchanged.
- Randomness comes from hashing a seed and the row, so reruns and task retries are deterministic.
"""

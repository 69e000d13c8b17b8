"""Operators that prepare a corpus of documents for training language models.

They read the columns ``doc_id`` (a long) and ``text``, and handle edge cases consistently:

- Null text is treated as empty, and an empty input produces an empty result.
- Texts are never split, so a task needs memory proportional to its longest text.
- Other columns may have any name and contain nulls. Operators that add columns preserve them,
  except that an output column overwrites an input column of the same name.

Each operator documents how it handles ties, duplicate rows and null ids.
"""

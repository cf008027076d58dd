"""Operators that turn a table of documents into training data for language models.

They read the ``text`` column and, where order or identity matters, the integer ``doc_id`` column. Unless
documented otherwise, every operator follows these rules:

- Null text is treated as an empty string, and text is never truncated.
- Each input row produces one output row, so duplicates are preserved and empty input produces empty output.
- A null ``doc_id`` sorts last.
- Other columns pass through. An input column with the same name as an output column is overwritten.

Operators that compare documents with each other scan their input more than once and materialize intermediate
results in the shared scratch space. Pass them a stored table, or a cheap filter over one.
"""

"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column and append
result columns, overwriting any with the same name. Other columns pass through unchanged.
Each input row produces one output row, including duplicates, and empty input produces empty
output. Null text is treated as an empty string unless the operator documents otherwise.

Nothing else in the library depends on this package.
"""

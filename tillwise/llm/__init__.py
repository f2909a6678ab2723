"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators take a DataFrame with an integer ``doc_id`` column and a
``text`` column. Operators that add columns overwrite any with the same name and preserve the rest.
Nothing else in the library imports this package.
"""

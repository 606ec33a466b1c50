"""Training data preparation for language models. Nothing else in the library depends on this package.

Operators that add columns overwrite any input columns of the same name and preserve the
rest.
"""

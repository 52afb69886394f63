"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators take a DataFrame of documents and return it with added
columns. Edge cases are handled consistently: null text is treated as empty, duplicate rows get
identical results, empty input produces empty output, and output columns replace input columns of
the same name. All other columns pass through unchanged, regardless of name.
"""

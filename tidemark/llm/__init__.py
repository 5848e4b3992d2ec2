"""Text and vector operators for preparing language-model training data.

Each operator is a function from DataFrames to a DataFrame.  It reads only the
columns it names, so other columns of its input, whatever they are called, never
reach its result.
"""

"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames. Texts are cut into words and hashed
with NumPy inside Arrow batches; grouping, joining and counting are Spark's.
"""

"""Operators for preparing text corpora that language models are trained on.

Every operator takes and returns Spark DataFrames, reads only the columns it
names, and treats a null text as an empty one unless its docstring says
otherwise. Where Python runs inside tasks it works on Arrow batches cut into
blocks of bounded size, so memory follows the longest single text and not the
number of rows.
"""

"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames.  Python runs only inside
tasks, on Arrow batches; Spark reads, partitions, shuffles and writes the data.
"""

"""Jobs that prepare text corpora for training language models.

Every job takes DataFrames and returns a DataFrame; nothing else in the library depends on this subpackage.
"""

"""Corpus preparation for language-model training, as Spark jobs.

Every operator takes a DataFrame of documents and the names of its id and text
columns, selects only the columns it needs and returns only the columns its
docstring lists, so further columns of the input, whatever their names, never
interfere.  A NULL text counts as an empty one.  The `*_job` functions take
`(spark, data_dir)` and run an operator over a whole stored table.
"""

"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over a DataFrame of documents or pages. They keep
to the columns they need, so a table may carry any others beside them.
"""

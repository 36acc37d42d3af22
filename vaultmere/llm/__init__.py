"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame of documents with an integer `doc_id` and a string `text`. Unless documented
otherwise, null text is treated as an empty string, null IDs sort last, duplicate rows are
processed independently, and empty input produces empty output. When an operator passes other
columns through, its output columns overwrite input columns of the same name.
"""

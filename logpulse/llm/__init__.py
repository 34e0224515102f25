"""Preparation of language-model training text as Spark jobs.

Each module holds one operator over a table of documents (``doc_id, text, lang, source``)
or of web pages; ``jobs`` applies them to whole stored tables. Nothing outside this
subpackage imports it.
"""

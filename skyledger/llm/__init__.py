"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Reporting operators read only the
columns they reference; operators that filter or transform documents pass all other columns through.
"""

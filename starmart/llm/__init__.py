"""Operators that prepare text for training language models. See README.md in this folder.

Documents are rows with an integer ``doc_id`` and a ``text``. Null text is treated as empty.
Nothing else in the library imports this package.
"""

"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; :mod:`feedlens.llm.queries`
applies them to a folder of tables.
"""

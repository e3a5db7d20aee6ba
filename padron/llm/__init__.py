"""Preparation of language-model training data: text, web pages and embedding vectors.

Each module holds one operator with a general interface; ``padron.llm.jobs`` applies them to the
tables of a folder. Nothing else in the library imports this subpackage.
"""

"""Preparing text corpora for language-model training: filtering, de-duplication, mixing, tokens.

Each module holds one operator over a table of documents or pages.
``queries`` applies the operators, with production parameters, to whole tables.
"""

"""Operators for preparing language-model training data: text quality, language, duplicates, tokens, packing, search.

Every operator takes and returns DataFrames or columns; ``queries`` applies each of them to
the corpus tables of a folder.
"""

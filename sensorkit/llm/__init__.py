"""Operators that prepare web text, documents and conversations as language-model training data.

Each module holds one operator as ``DataFrame -> DataFrame`` functions; ``queries`` applies
them to the stored tables. Operators read only the columns they are told to, so further
columns never clash with their own.
"""

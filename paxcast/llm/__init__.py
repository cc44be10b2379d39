"""Operators that prepare text, chat, web-page and vector tables for language-model training.

Each module holds one operator.  ``jobs`` has the ready-made queries over a data folder.
Nothing else in the library imports this package.
"""

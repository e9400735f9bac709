"""Operators that turn crawled pages, logged chats and documents into language-model training data.

Nothing else in the library imports this subpackage.
"""

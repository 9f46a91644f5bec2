"""Preparing text, chats, vectors and crawled pages as language-model training
data. Each module holds one operator over DataFrames; ``jobs`` applies them to
the tables of a folder. Nothing else in the library imports this package."""

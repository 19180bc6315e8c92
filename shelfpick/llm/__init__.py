"""Text corpus preparation for language model training: cleaning, mixing, tokenization and search.

Each operator is a module that takes DataFrames; ``jobs`` applies them to a directory of tables.
Nothing else in shelfpick depends on this package.
"""

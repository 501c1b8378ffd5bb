"""Text corpus preparation for language model training: filter, deduplicate, mix and tokenize.

Nothing else in the library depends on this package.
"""

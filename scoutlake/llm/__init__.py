"""Text corpus preprocessing for language model training: filtering, deduplication, scanning and tokenization.

Nothing outside this subpackage depends on it. ``jobs`` applies the operators to the tables in a corpus folder.
"""

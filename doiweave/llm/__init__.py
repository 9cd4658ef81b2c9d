"""Text preprocessing for language model training: filtering, deduplication, mixing, formatting and tokenization.

Nothing else in the library depends on this package. See its README for a description of the operators.
"""

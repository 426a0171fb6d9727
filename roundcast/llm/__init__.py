"""Text preprocessing for language-model training: filtering, deduplication, scoring and formats.

Nothing else in the library depends on this package.
"""

"""Text corpus preparation for LLM training: filtering, deduplication, mixing and tokenization.

Nothing else in tillbook depends on this package.
"""

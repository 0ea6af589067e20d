"""LLM training data preparation: filtering, deduplication, decontamination, formatting and tokenization.

Each module implements one DataFrame or column operator; ``jobs`` applies them to the input tables. Nothing else in
the library depends on this package.
"""

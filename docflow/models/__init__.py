"""Encoders, language models and classifiers, with interfaces for custom implementations."""

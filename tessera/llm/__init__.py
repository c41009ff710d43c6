"""Operators that prepare text for language-model training: counting, filtering, deduplicating, encoding."""

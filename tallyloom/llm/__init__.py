"""Text preparation for language-model training: filtering, deduplication, mixing, packing and archiving.

Each module implements one DataFrame operator. :mod:`tallyloom.llm.queries` applies them to stored tables.
"""

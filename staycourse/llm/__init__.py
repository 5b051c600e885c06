"""Preparing text corpora for language models: filtering, deduplicating, scoring, tokenizing and archiving."""

"""Reusable DataFrame operators: poll assignment, metrics, dedup, words, word cloud."""

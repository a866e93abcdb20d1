"""Preparation of training text at corpus scale: extraction, filtering, deduplication and mixing."""

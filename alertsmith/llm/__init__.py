"""Preparation of text and web-page collections for language-model training."""

"""Preparation of language-model training data: scoring, de-duplication, filters, packing and archives."""

"""Detect and mask personal data (PII) with strict patterns and a word-shape CRF tagger."""

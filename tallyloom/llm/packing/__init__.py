"""Tokenize documents and pack them into training sequences, splitting only those that don't fit."""

"""Fuzzy matching and entity resolution for cars and buyers."""

"""Tokenization, tagging, embedding and entity extraction for headlines and article bodies."""

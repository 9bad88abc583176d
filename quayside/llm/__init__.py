"""Operators that prepare training text: filters, tokens, scores, near copies, mixing and archives."""

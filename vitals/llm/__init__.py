"""Operators that prepare text and vector collections for model training.

Each module holds one operator with a general interface and, at its end, the
job that applies it to a whole ``documents`` or ``embeddings`` table.  Texts
are processed whole; null texts count as empty unless a docstring says
otherwise.
"""

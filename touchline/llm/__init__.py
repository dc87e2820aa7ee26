"""Text-corpus preparation at cluster scale: duplicates, decontamination, tokens, languages, quality, privacy.

Each module holds one operator that takes and returns DataFrames; ``corpus_queries``
applies them to the landed ``documents``, ``benchmark`` and ``embeddings`` tables.
"""

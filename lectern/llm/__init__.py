"""Preparing text corpora for language-model training.

Each module holds one operation over a table of documents (or conversations): formatting
chats, telling languages apart, token files, secrets, repeated passages, benchmark leaks,
fingerprints, near-duplicates, packing, quality scores, ranked search, likelihoods and clusters
of embeddings. ``queries`` runs each of them over the tables of a data folder.
"""

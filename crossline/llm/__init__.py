"""Operators that prepare text corpora for language-model training.

Each module holds one operator: near-duplicate search over embeddings and over
text fingerprints, removal of repeated line runs, quality and toxicity
classifiers, benchmark decontamination, tokenizer encoding and token
accounting, secret scans, pseudonyms for personal numbers and dates, phrase
mining, language identification and periodic runs.
``queries`` applies each of them to a folder of tables.
"""

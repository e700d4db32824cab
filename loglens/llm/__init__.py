"""Preparation of text corpora for language-model training: deduplication,
decontamination, filtering, scoring, masking and tokenizing of documents."""

"""Preparing text corpora for language-model training.

Each module holds one operator over a documents table: secret, licence and
toxicity scans, language and quality models, exact and near duplicates,
source mixing and sequence packing.  ``queries`` applies them to stored tables.
"""

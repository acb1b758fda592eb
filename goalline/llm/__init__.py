"""Preparing text corpora for language-model training, as Spark jobs.

Web archives, main-text extraction, quality scoring, near-duplicate removal,
benchmark decontamination, secret and personal-data scans, document
fingerprints, byte-level BPE and sequence packing.
"""

"""Operators for preparing large text and embedding corpora.

Language identification, near-duplicate search over texts and vectors, benchmark
decontamination, source mixing, secret and personal-data scans, web archives, sharding
and token files.  Each module holds one operator with its own interface; ``queries``
applies them to the corpus tables.
"""

"""Operators that prepare text corpora for training language models.

Each module holds one operator: near-duplicate removal, benchmark
decontamination, sequence packing, exact nearest neighbours, toxicity
scores, secret and personal-data scans, language-model scores, sharding, URL
filters, ranked lexical search, conversation tries and text fingerprints.  An operator takes DataFrames and returns DataFrames; the
functions that take ``(spark, source_dir)`` apply it to a folder of tables.
"""

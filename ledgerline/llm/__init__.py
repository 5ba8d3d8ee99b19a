"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface; ``corpus_queries``
applies the operators to the corpus tables with production parameters.
"""

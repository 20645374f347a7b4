"""Preparation of text corpora for training language models.

Filtering, de-duplication, scoring and packing of documents at corpus scale.
Every operator takes and returns Spark DataFrames; models are trained here.
"""

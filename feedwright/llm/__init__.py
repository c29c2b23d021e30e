"""Operators for preparing text corpora to train language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
``jobs`` applies them to a folder of stored tables.
"""

"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface; :mod:`ebbflow.llm.queries`
applies them to the tables of a data folder.
"""

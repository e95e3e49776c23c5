"""Preparing text corpora for language-model training.

Every operator is a function of DataFrames that leaves its input rows whole.
``jobs`` applies the operators to the standard tables of a corpus folder.
"""

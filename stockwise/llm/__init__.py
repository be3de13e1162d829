"""Corpus preparation for language-model training: filters, near-duplicates, tokens, mixing.

Every operator takes DataFrames and returns a DataFrame.  Texts are read whole;
null texts count as empty unless an operator says otherwise.
"""

"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrame to DataFrame with its
own parameters.  ``queries`` applies them to whole tables of a folder, and
``corpus_pipeline.py`` at the top of the repository chains several of them.

The operators take their input columns by name and return only the columns they
document, so further columns of the input, whatever their names, never clash.
"""

"""Preparation of text corpora for training language models, as Spark jobs.

Every operator takes DataFrames and parameters and returns a DataFrame;
``queries`` applies them to the tables of a data folder.
"""

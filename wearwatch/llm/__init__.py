"""Prepare text corpora and embeddings for language model training.

Operators take and return DataFrames. Those that evaluate each text independently preserve all input rows and columns
and add their output columns, replacing any input column of the same name. Nothing else in the library imports this
package.
"""

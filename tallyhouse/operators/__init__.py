"""Core transformations, implemented as functions from DataFrames to DataFrames."""

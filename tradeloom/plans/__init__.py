"""Trade warehouse transformations, written as functions from DataFrames to DataFrames."""

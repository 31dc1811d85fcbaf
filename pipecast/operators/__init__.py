"""The planning models, data checks and diagnostics as functions from DataFrames to DataFrames."""

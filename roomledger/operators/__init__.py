"""Report operators: functions from DataFrames to DataFrames."""

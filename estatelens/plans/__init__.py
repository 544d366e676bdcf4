"""The queries: functions from typed DataFrames to lazy result DataFrames."""

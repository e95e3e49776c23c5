"""Sources and sinks: feed tables, landed CSV lines and files, JSON messages,
API poll responses and the Parquet table store that holds the model."""

"""Reading and writing votes: Parquet tables, landed text files, the delimited catalog
table and text report sinks."""
